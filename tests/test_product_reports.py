"""Retention, ad spend and the event catalogue, on small rows worked out by hand."""

import datetime as dt
from decimal import Decimal
from dayloom.plans import downloads as DL
from dayloom.plans import reports as R

D = dt.date
DEVICE_DAILY = "dt date, prop_device_id string, platform string, is_new_device boolean, content_consume_count long, session_duration_sec double"


def devices(spark, *rows):
    return spark.createDataFrame([(*r, r[0] == D(2024, 12, 1), 3, 10.0) for r in rows], DEVICE_DAILY)


def test_retention_counts_returns_to_the_same_platform_on_the_exact_day(spark):
    rows = devices(spark, *((D(2024, 12, d), dev, p) for d, dev, p in (
        (1, "a", "iOS"), (2, "a", "iOS"), (8, "a", "iOS"), (1, "b", "iOS"), (2, "b", "h5"), (9, "b", "iOS"), (3, "c", "iOS"))))
    got = {(r.dt.day, r.platform): tuple(r)[2:] for r in R.device_retention_by_platform(rows, D(2024, 12, 1), D(2024, 12, 8), D(2024, 12, 10)).collect()}
    half = Decimal("0.5")
    assert got == {
        (1, "iOS"): (2, half, half, None), (2, "iOS"): (1, 0, 0, None), (2, "h5"): (1, 0, 0, None),
        (3, "iOS"): (1, 0, None, None), (8, "iOS"): (1, 0, None, None)}


def test_daily_reports_look_one_day_past_their_range(spark):
    dev = devices(spark, (D(2024, 12, 1), "a", "iOS"), (D(2024, 12, 2), "a", "iOS"), (D(2024, 12, 2), "b", "iOS"), (D(2024, 12, 3), "b", "iOS"))
    users = spark.createDataFrame([(D(2024, 12, 2), "u", "h5", True)], "dt date, prop_user_id string, platform string, is_new_user boolean")
    total = {(r.dt.day, r.platform): tuple(r)[2:] for r in R.report_daily_total(dev, users, D(2024, 12, 1), D(2024, 12, 2)).collect()}
    assert total == {(1, "iOS"): (1, 0, 10, 3, 1), (2, "iOS"): (2, 0, 10, 3, Decimal("0.5")), (2, "h5"): (0, 1, 0, 0, 0)}
    downloads = spark.createDataFrame([(D(2024, 12, 1), "Android", 7)], "dt date, platform string, new_download_count long")
    new = {(r.dt.day, r.platform): tuple(r)[2:] for r in R.report_daily_new(dev, users, downloads, D(2024, 12, 1), D(2024, 12, 2)).collect()}
    assert new == {(1, "iOS"): (1, 0, 10, 3, 1, 0), (2, "h5"): (0, 1, 0, 0, 0, 0), (1, "Android"): (0, 0, 0, 0, 0, 7)}


def test_visitor_retention_has_a_row_for_each_offset(spark):
    ctx = spark.createDataFrame([(D(2024, 12, 1), "v"), (D(2024, 12, 1), "v"), (D(2024, 12, 1), "w"), (D(2024, 12, 2), "v"), (None, "v"), (D(2024, 12, 8), None)],
                                "dt date, visitor_id string")
    got = {(r.dt.day, r.offset): (r.cohort_size, r.returned, r.rate) for r in R.cohort_retention(ctx, D(2024, 12, 4)).collect()}
    assert got == {(1, 1): (2, 1, Decimal("0.5")), (1, 7): (2, 0, None), (1, 30): (2, 0, None),
                   (2, 1): (1, 0, 0), (2, 7): (1, 0, None), (2, 30): (1, 0, None)}


def payload(*rows):
    items = ",".join('{"country_name":"%s","fee":"%s","impression":"10","click":"1"}' % r for r in rows)
    return '{"data":{"data_list":[%s]}}' % items


def fetches(spark, *rows):
    return spark.createDataFrame([(D(2024, 12, d), dt.datetime(2024, 12, at), p) for d, at, p in rows],
                                 "report_day date, fetched_at timestamp_ntz, payload string")


def test_cost_per_install_is_that_of_the_whole_day(spark):
    spend = spark.createDataFrame([(D(2024, 12, 1), "CA", 6.0, 1, 1), (D(2024, 12, 1), "CA", None, 2, None), (D(2024, 12, 1), None, 3.0, 1, 1),
                                   (D(2024, 12, 2), "CA", 4.0, 1, 1), (D(2024, 12, 3), "CA", None, None, 1)],
                                  "dt date, country_name string, fee double, impression long, click long")
    installs = spark.createDataFrame([(D(2024, 12, 1), 2), (D(2024, 12, 1), 1), (D(2024, 12, 3), 5), (D(2024, 12, 4), 9)], "dt date, installs long")
    got = {(r.dt.day, r.country_name): tuple(r)[2:] for r in DL.ad_spend_daily(spend, installs).collect()}
    assert got == {(1, "CA"): (6.0, 3, 1, 9.0, 3, 3.0), (1, None): (3.0, 1, 1, 9.0, 3, 3.0),
                   (2, "CA"): (4.0, 1, 1, 4.0, 0, 0.0), (3, "CA"): (None, None, 1, None, 5, None)}
