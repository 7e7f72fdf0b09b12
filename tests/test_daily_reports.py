"""Summaries and daily reports, on small rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from dayloom.plans import reports as R
from dayloom.plans import summaries as S

ONE, TWO, THREE = (dt.date(2024, 12, d) for d in (1, 2, 3))
HALF = Decimal("0.5")


def tuples(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_device_and_user_summaries(spark, events):
    ctx = events(
        {"name": "app_launch", "prop_device_id": "d", "prop_user_id": "u", "platform": "iOS", "raw_event_id": "l1", "args_session_duration": Decimal(4000)},
        {"name": "app_launch", "prop_device_id": "d", "platform": "iOS", "raw_event_id": "l1", "args_session_duration": Decimal(1500)},
        {"name": "app_launch", "prop_device_id": "d", "platform": "iOS", "args_session_duration": Decimal(500)},
        {"name": "v_product_detail", "prop_device_id": "d", "platform": "iOS", "raw_event_id": "c1"},
        {"name": "v_product_detail", "prop_device_id": "d", "platform": "iOS", "raw_event_id": "c1"},
        {"name": "v_product_detail", "prop_device_id": "d", "prop_user_id": "u", "platform": "h5", "raw_event_id": "c2", "day": 2},
        {"name": "c_like", "prop_device_id": "", "prop_user_id": "", "platform": "iOS"}, {"name": "c_like", "prop_device_id": "e", "platform": "iOS", "day": None})
    devices = S.first_active(ctx, "prop_device_id")
    assert tuples(devices) == [("d", ONE)]
    assert tuples(S.device_daily(ctx, devices)) == [(ONE, "d", "iOS", ONE, True, 1, 4.5), (TWO, "d", "h5", ONE, False, 1, 0.0)]
    early = spark.createDataFrame([("u", TWO)], "prop_user_id string, first_active_date date")
    assert tuples(S.user_daily(ctx, early, TWO, TWO)) == [(TWO, "u", "h5", TWO, True, 1)]


def test_items_seen_and_clicked_per_device(events):
    seen = {"name": "v_home_feeds", "prop_device_id": "d", "raw_event_id": "f"}
    ctx = events({**seen, "product_code": "1"}, {**seen, "product_code": "1"}, {**seen, "post_code": "1"}, {**seen, "post_code": ""},
                 {**seen, "name": "v_shop_feeds", "product_code": "1", "raw_event_id": "g"}, {**seen, "name": "v_product_detail", "product_code": "1"},
                 {**seen, "name": "c_like", "product_code": "1"}, {**seen, "prop_device_id": None, "product_code": "1"})
    assert tuples(S.content_item_device_daily(ctx)) == [(ONE, "d", 3, 1)]  # once for each event


def test_visitor_months_and_time_spent(spark, events):
    ctx = events(
        {"name": "app_launch", "visitor": "v", "raw_event_id": "l", "args_session_duration": Decimal(60000)},
        {"name": "app_launch", "visitor": "v", "raw_event_id": "l", "args_session_duration": Decimal(30000)},
        {"name": "app_launch", "visitor": "w", "args_session_duration": None}, {"name": "app_launch", "visitor": None, "args_session_duration": Decimal(1)},
        {"name": "app_launch", "visitor": "v", "day": 2, "args_session_duration": Decimal(90000)})
    assert tuples(R.session_duration_daily(ctx)) == [(ONE, "v", 1, 60), (TWO, "v", 1, 90)]
    assert tuples(R.monthly_active_visitors(spark, ctx, ONE, THREE)) == [(ONE, 2, 2, 1), (TWO, 1, 2, HALF), (THREE, 0, 2, 0)]
    # the next-day rate of day 2 is not known until day 3 is over
    assert tuples(R.report_duration_frequency(spark, ctx, ONE, THREE, as_of=THREE)) == [
        (ONE, 2, 1, HALF, 1, HALF, HALF, None, None, 2, 1), (TWO, 1, Decimal("1.5"), Decimal("1.5"), 1, 1, None, None, None, 2, HALF),
        (THREE, 0, 0, 0, 0, 0, 0, 0, 0, 2, 0)]


def test_tryon_and_cart_reports(spark, events):
    confirm = {"name": "c_tryon_confirm", "visitor": "v", "post_code": "a"}
    ctx = events(
        {**confirm, "raw_event_id": "1"}, {**confirm, "raw_event_id": "1", "post_code": "b"}, {**confirm, "raw_event_id": "2"}, {**confirm, "visitor": "w"},
        {**confirm, "visitor": None}, {**confirm, "post_code": None}, {**confirm, "day": 3},
        {"name": "c_tryon", "visitor": "v"}, {"name": "c_tryon", "visitor": "v"}, {"name": "c_tryon", "visitor": "w"}, {"name": "c_add_cart", "visitor": "x"},
        {"name": "c_add_cart", "visitor": "x", "day": 2})
    assert tuples(R.report_tryon_confirm(spark, ctx, ONE, TWO)) == [(ONE, 3, 2, Decimal("1.5")), (TWO, 0, 0, 0)]
    assert tuples(R.report_tryon_add_cart(spark, ctx, ONE, TWO)) == [(ONE, 2, 1, HALF), (TWO, 0, 1, 0)]
    posts = spark.createDataFrame([(1, "a", "A", "ann"), (2, "unseen", "U", "x")], "post_id long, post_code string, title string, creator string")
    assert tuples(R.report_post_tryon_confirm(ctx, posts, ONE, TWO)) == [(ONE, 1, "a", "A", "ann", 3, 2, Decimal("1.5"))]


def test_product_report_counts_variants_apart(events):
    item = {"product_code": "p", "visitor": "v"}
    ctx = events(
        {**item, "name": "v_product_detail"}, {**item, "name": "v_home_feeds"}, {**item, "name": "v_home_feeds", "args_sku": '"s"'},
        {**item, "name": "c_tryon", "args_sku": "s", "args_page_key": "product_detail"}, {**item, "name": "c_tryon", "args_sku": "s", "args_page_key": "product_detail"},
        {**item, "name": "c_tryon", "args_sku": "s", "args_page_key": "home"}, {**item, "name": "c_tryon", "args_sku": "NULL", "args_page_key": "product_detail"},
        {**item, "name": "c_add_cart", "args_sku": "s"}, {**item, "name": "c_add_cart", "args_sku": "s"}, {**item, "name": "c_add_cart", "product_code": ""})
    assert tuples(R.report_product_tryon(ctx)) == [(ONE, "p", "s", 1, 2, 1), (ONE, "p", None, 1, 0, 0)]


def test_home_modules_and_their_weighted_rate(spark, events):
    ctx = events(
        {"name": "v_home_star", "visitor": "v"}, {"name": "v_home_star", "visitor": "w"}, {"name": "c_home_star", "visitor": "v"}, {"name": "c_home_star", "visitor": "v"},
        {"name": "c_home_star", "visitor": None}, {"name": "v_home_stars", "visitor": "v"}, {"name": "c_home_brand", "visitor": "v"},
        *({"name": "v_home_star", "visitor": x, "day": 2} for x in "abcdef"))
    report = R.report_home_module(spark, ctx, ONE, TWO, ("star", "brand"))
    assert tuples(report) == [(ONE, "brand", 0, 1, 0, 1, 1), (ONE, "star", 2, 1, HALF, 3, 3), (TWO, "brand", 0, 0, 0, 0, 0), (TWO, "star", 6, 0, 0, 0, 0)]
    assert tuples(R.weighted_rate_rollup(report)) == [("brand", 0, 0.0), ("star", 8, 0.125)]


def test_scorecard_joins_sources_by_day(spark):
    videos = spark.createDataFrame([(ONE, "a", True, True, 10), (ONE, "b", None, True, 30), (ONE, "c", False, False, 0)],
                                   "dt date, video_key string, is_new_video boolean, is_active_video boolean, daily_view_increment long")
    downloads = spark.createDataFrame([(ONE, 4), (TWO, 5)], "dt date, new_download_count long")
    devices = spark.createDataFrame([(ONE, "d", "iOS", True, 9.0), (ONE, "d", "h5", True, 1.0), (ONE, "e", "h5", False, 0.0)],
                                    "dt date, prop_device_id string, platform string, is_new_device boolean, session_duration_sec double")
    users = spark.createDataFrame([(ONE, "u", "iOS"), (ONE, "u", "h5"), (ONE, "w", "h5"), (TWO, "w", "h5")], "dt date, prop_user_id string, platform string")
    items = spark.createDataFrame([(ONE, "d", 6, 2), (ONE, "e", 2, 0)], "dt date, prop_device_id string, exposure_item_count long, click_item_count long")
    got = tuples(R.report_investor(spark, videos, downloads, devices, users, items, ONE, TWO, as_of=THREE))
    assert got == [(ONE, 1, 2, 40, 20, 4, Decimal("0.1"), 2, 1, 2, 2, 10, 4, 1, Decimal("0.25"), HALF, None),
                   (TWO, 0, 0, 0, 0, 5, 0, 0, 0, 0, 1, 0, 0, 0, 0, None, None)]
