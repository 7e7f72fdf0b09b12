"""Daily reports over the detail table with context and the daily summaries.

Every report is a chain of distinct-then-count aggregations keyed by day (and
a small dimension such as platform, module or post). Distinct counts are
computed as a distinct projection followed by a count, so Spark plans a
partial aggregation before each shuffle and no key's rows gather in one task
unless that key is a single (day, visitor) pair. Dense reports are joined to
a generated day grid (days x a handful of labels), never to a data table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import params
from ..functions.columns import clean_sku, mature_ratio, present, ratio
from ..operators.channels import home_module_roles
from .downloads import day_spine
from .summaries import in_days


# Columns of the retention rates, by their offset in days.
RATE_NAMES = {1: "next_day_retention_rate", 7: "day_7_retention_rate", 30: "day_30_retention_rate"}


def _z():
    return F.lit(0).cast("bigint")


def _zero(c: str):
    return F.coalesce(F.col(c), _z()).alias(c)


# ---- visitors ---------------------------------------------------------------------------------------

def visitor_days(ctx: DataFrame) -> DataFrame:
    """Distinct (dt, visitor_id) activity pairs; NULL visitors and days are ignored."""
    return ctx.filter(F.col("visitor_id").isNotNull() & F.col("dt").isNotNull()).select("dt", "visitor_id").distinct()


def seen_again(active: DataFrame, keys: list[str], offsets=params.RETENTION_OFFSETS) -> DataFrame:
    """Add again_N for each offset N: whether the same keys have a row exactly N days later.

    active has one row per keys and day. All offsets are range frames over the same sorted rows,
    so they share one shuffle, and a partition holds no more rows than there are days.
    """
    days = Window.partitionBy(*keys).orderBy(F.unix_date("dt"))
    return active.select("*", *[(F.count("*").over(days.rangeBetween(n, n)) > 0).alias(f"again_{n}") for n in offsets])


def returners(active: DataFrame, offsets=params.RETENTION_OFFSETS) -> DataFrame:
    """Per dt: cohort_size visitors, and for each offset N returned_N, those active again on exactly dt+N."""
    return seen_again(active, ["visitor_id"], offsets).groupBy("dt").agg(
        F.count("*").alias("cohort_size"), *[F.count_if(f"again_{n}").alias(f"returned_{n}") for n in offsets])


def cohort_retention(ctx: DataFrame, as_of: _dt.date = params.AS_OF, offsets=params.RETENTION_OFFSETS) -> DataFrame:
    pairs = [F.struct(F.lit(n).cast("int").alias("offset"), F.col(f"returned_{n}").alias("returned")) for n in offsets]
    j = returners(visitor_days(ctx), offsets).select("dt", "cohort_size", F.inline(F.array(*pairs)))
    rate = F.when(F.date_add("dt", F.col("offset")) > F.date_sub(F.lit(as_of), 1), F.lit(None).cast("decimal(38,9)")).otherwise(
        ratio("returned", "cohort_size"))
    return j.select("dt", "offset", "cohort_size", "returned", rate.alias("rate"))


def month_visitors(active: DataFrame, as_of: _dt.date = params.AS_OF) -> DataFrame:
    """(month, mau_uv): distinct visitors per calendar month, days up to as_of."""
    return (
        active.filter(F.col("dt") <= F.lit(as_of))
        .select(F.trunc("dt", "month").alias("month"), "visitor_id").distinct()
        .groupBy("month").agg(F.count(F.lit(1)).alias("mau_uv"))
    )


def monthly_active_visitors(spark: SparkSession, ctx: DataFrame, first: _dt.date = params.FIRST_DAY,
                            last: _dt.date = params.LAST_DAY, as_of: _dt.date = params.AS_OF) -> DataFrame:
    active = visitor_days(ctx)
    dau = active.groupBy("dt").agg(F.count(F.lit(1)).alias("dau_uv"))
    days = day_spine(spark, first, last).withColumn("month", F.trunc("dt", "month"))
    j = days.join(dau, "dt", "left").join(month_visitors(active, as_of), "month", "left")
    return j.select("dt", _zero("dau_uv"), _zero("mau_uv"), ratio(_zero("dau_uv"), _zero("mau_uv")).alias("dau_mau"))


def approx_daily_visitors(ctx: DataFrame, lg_k: int = 14) -> DataFrame:
    """HLL sketch estimate of distinct visitors per (dt, platform).

    The sketch keeps exact coupons while a group is small, so small counts
    come out exact; lg_k=14 gives about 0.8% standard error beyond that.
    """
    rows = ctx.filter(F.col("visitor_id").isNotNull() & F.col("dt").isNotNull())
    return rows.groupBy("dt", "platform").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("visitor_id", lg_k)).cast("bigint").alias("approx_uv"))


def daily_visitor_sketches(ctx: DataFrame, lg_k: int = 14) -> DataFrame:
    """One mergeable HLL sketch of visitors per business day (the partial state kept per day)."""
    rows = ctx.filter(F.col("visitor_id").isNotNull() & F.col("dt").isNotNull())
    return rows.groupBy("dt").agg(F.hll_sketch_agg("visitor_id", lg_k).alias("sketch"))


def approx_monthly_active_visitors(day_sketches: DataFrame) -> DataFrame:
    """Month estimates from merged daily sketches, so a month is refreshed without rescanning its days."""
    return day_sketches.groupBy(F.trunc("dt", "month").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("approx_mau"))


# ---- launches and time spent -----------------------------------------------------------------------

def launches(ctx: DataFrame) -> DataFrame:
    """One row per launch event: dt, visitor_id and its greatest reported duration in milliseconds."""
    rows = ctx.filter((F.col("event_name") == "app_launch") & F.col("visitor_id").isNotNull()
                      & F.col("args_session_duration").isNotNull() & F.col("dt").isNotNull())
    ek = F.coalesce(F.col("raw_event_id"), F.col("hash_id"))
    return rows.groupBy("dt", "visitor_id", ek.alias("_ek")).agg(F.max("args_session_duration").alias("ms"))


def session_duration_daily(ctx: DataFrame) -> DataFrame:
    return launches(ctx).groupBy("dt", "visitor_id").agg(
        F.count(F.lit(1)).alias("launch_count"),
        (F.sum("ms") / F.lit(1000)).cast("decimal(38,9)").alias("duration_sec"),
    )


def report_duration_frequency(spark: SparkSession, ctx: DataFrame, first: _dt.date = params.FIRST_DAY,
                              last: _dt.date = params.LAST_DAY, as_of: _dt.date = params.AS_OF) -> DataFrame:
    active = visitor_days(ctx)
    back = returners(active)
    launch = launches(ctx).groupBy("dt").agg(
        F.count(F.lit(1)).alias("app_launch_count"),
        F.round(F.sum("ms") / F.lit(60000), 9).cast("decimal(38,9)").alias("total_duration_min"))
    days = day_spine(spark, first, last).withColumn("month", F.trunc("dt", "month"))
    j = (days.join(back, "dt", "left").join(launch, "dt", "left")
         .join(month_visitors(active, as_of), "month", "left"))
    dau_uv = F.coalesce("cohort_size", _z())
    total = F.coalesce("total_duration_min", F.lit(0).cast("decimal(38,9)"))
    return j.select(
        "dt", dau_uv.alias("dau_uv"), total.alias("total_duration_min"),
        ratio(total, dau_uv).alias("avg_duration_min"),
        _zero("app_launch_count"),
        ratio(F.coalesce("app_launch_count", _z()), dau_uv).alias("avg_visit_freq"),
        *[mature_ratio(_zero(f"returned_{n}"), dau_uv, "dt", n, as_of).alias(name) for n, name in RATE_NAMES.items()],
        _zero("mau_uv"),
        ratio(dau_uv, F.coalesce("mau_uv", _z())).alias("dau_mau"),
    )


# ---- platform reports over the daily summaries ------------------------------------------------------

def _later(day: _dt.date | None, days: int) -> _dt.date | None:
    return day and day + _dt.timedelta(days=days)


def _returning_devices(device_daily: DataFrame, first: _dt.date | None, last: _dt.date | None, offsets) -> DataFrame:
    """The device rows from first to last with again_N; no day is read but these and those they return on."""
    needed = in_days(device_daily, first, _later(last, max(offsets)))
    return in_days(seen_again(needed, ["prop_device_id", "platform"], offsets), first, last)


def device_retention_by_platform(device_daily: DataFrame, first: _dt.date = params.FIRST_DAY, last: _dt.date = params.LAST_DAY,
                                 as_of: _dt.date = params.AS_OF) -> DataFrame:
    """Devices per day and platform, and the shares that came back to it after 1, 7 and 30 days.

    A rate is NULL until its return day is over. device_daily also covers the days after `last`.
    """
    counts = _returning_devices(device_daily, first, last, params.RETENTION_OFFSETS).groupBy("dt", "platform").agg(
        F.count("*").alias("device_count"), *[F.count_if(f"again_{n}").alias(f"_{n}") for n in RATE_NAMES])
    return counts.select("dt", "platform", "device_count", *[
        mature_ratio(f"_{n}", "device_count", "dt", n, as_of).alias(name) for n, name in RATE_NAMES.items()])


def _platform_report(devices: DataFrame, users: DataFrame) -> DataFrame:
    """Per day and platform: devices (rows with again_1) and users, time spent, consumption and next-day retention."""
    dev = devices.groupBy("dt", "platform").agg(
        F.count("*").alias("device_count"), F.sum("session_duration_sec").alias("_dur"),
        F.sum("content_consume_count").alias("_consume"), F.count_if("again_1").alias("_next"))
    u = users.groupBy("dt", "platform").agg(F.count("*").alias("user_count"))
    dc = F.coalesce("device_count", _z())
    return dev.join(u, ["dt", "platform"], "full").select(
        "dt", "platform", dc.alias("device_count"), _zero("user_count"),
        ratio(F.coalesce("_dur", F.lit(0.0)), dc, 9).alias("avg_duration_sec"),
        ratio(F.coalesce("_consume", _z()), dc, 9).alias("avg_content_consume_count"),
        ratio(F.coalesce("_next", _z()), dc).alias("next_day_retention_rate"),
    )


def report_daily_total(device_daily: DataFrame, user_daily: DataFrame, first: _dt.date = params.FIRST_DAY,
                       last: _dt.date = params.LAST_DAY) -> DataFrame:
    """device_daily also covers the day after `last`, for its next-day retention."""
    return _platform_report(_returning_devices(device_daily, first, last, (1,)), in_days(user_daily, first, last))


def report_daily_new(device_daily: DataFrame, user_daily: DataFrame, downloads: DataFrame,
                     first: _dt.date = params.FIRST_DAY, last: _dt.date = params.LAST_DAY) -> DataFrame:
    new_dev = _returning_devices(device_daily, first, last, (1,)).filter(F.col("is_new_device"))
    base = _platform_report(new_dev, in_days(user_daily, first, last).filter(F.col("is_new_user")))
    dl = in_days(downloads, first, last).select("dt", "platform", "new_download_count")
    j = base.join(dl, ["dt", "platform"], "full")
    dec0 = F.lit(0).cast("decimal(38,9)")
    return j.select(
        "dt", "platform", _zero("device_count"), _zero("user_count"),
        F.coalesce("avg_duration_sec", dec0).alias("avg_duration_sec"),
        F.coalesce("avg_content_consume_count", dec0).alias("avg_content_consume_count"),
        F.coalesce("next_day_retention_rate", dec0).alias("next_day_retention_rate"),
        _zero("new_download_count"),
    )


# ---- try-on, cart and product reports ---------------------------------------------------------------

def _confirm_rows(ctx: DataFrame) -> DataFrame:
    return ctx.filter((F.col("event_name") == "c_tryon_confirm") & F.col("raw_event_id").isNotNull()
                      & F.col("visitor_id").isNotNull() & F.col("post_code").isNotNull())


def _pv_uv(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct events and distinct visitors per key, each from its own distinct projection."""
    pv = rows.select(*keys, "raw_event_id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("click_use_pv"))
    uv = rows.select(*keys, "visitor_id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("click_use_uv"))
    return pv.join(uv, keys, "full")


def report_tryon_confirm(spark: SparkSession, ctx: DataFrame, first: _dt.date = params.FIRST_DAY,
                         last: _dt.date = params.LAST_DAY) -> DataFrame:
    counts = _pv_uv(in_days(_confirm_rows(ctx), first, last), ["dt"])
    j = day_spine(spark, first, last).join(counts, "dt", "left")
    return j.select("dt", _zero("click_use_pv"), _zero("click_use_uv"),
                    ratio(_zero("click_use_pv"), _zero("click_use_uv")).alias("avg_click_use_count_per_user"))


def shopping_funnel(spark: SparkSession, ctx: DataFrame, first: _dt.date = params.FIRST_DAY,
                    last: _dt.date = params.LAST_DAY) -> DataFrame:
    """Visitors who viewed a product, then tried on, then added to cart, per day and in that order.

    A try-on counts from the visitor's first view of the day on; a cart event counts if it is
    not before such a try-on, so the day's last one decides. Each visitor's first view and last
    cart event are two partial aggregates, to which the try-ons are joined.
    """
    steps = in_days(ctx, first, last).filter(F.col("visitor_id").isNotNull() & F.col("event_ts").isNotNull())
    view, cart = (F.when(F.col("event_name") == e, F.col("event_ts")) for e in ("v_product_detail", "c_add_cart"))
    keys = ["dt", "visitor_id"]
    ends = steps.filter(F.col("event_name").isin("v_product_detail", "c_add_cart")).groupBy(*keys).agg(
        F.min(view).alias("_view"), F.max(cart).alias("_cart")).filter(F.col("_view").isNotNull())
    tried = steps.filter(F.col("event_name") == "c_tryon").select(*keys, "event_ts").join(ends, keys).filter(
        F.col("event_ts") >= F.col("_view")).groupBy(*keys).agg(F.min("event_ts").alias("_tryon"), F.max("_cart").alias("_cart"))
    views = ends.groupBy("dt").agg(F.count("*").alias("view_uv"))
    later = tried.groupBy("dt").agg(F.count("*").alias("tryon_uv"), F.count_if(F.col("_cart") >= F.col("_tryon")).alias("cart_uv"))
    j = day_spine(spark, first, last).join(views, "dt", "left").join(later, "dt", "left")
    return j.select("dt", _zero("view_uv"), _zero("tryon_uv"), _zero("cart_uv"),
                    ratio(_zero("tryon_uv"), _zero("view_uv")).alias("tryon_rate"), ratio(_zero("cart_uv"), _zero("tryon_uv")).alias("cart_rate"))


# Reference SQL of dedupe_posts over a `posts` view (used by tests).
DEDUPE_POSTS_SQL = """
SELECT post_code, post_id, title AS post_name, creator
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY post_code
                               ORDER BY post_id NULLS FIRST, title NULLS FIRST, creator NULLS FIRST) AS rn
  FROM posts
  WHERE post_code IS NOT NULL
)
WHERE rn = 1
"""


def dedupe_posts(posts: DataFrame) -> DataFrame:
    best = F.min(F.struct("post_id", "title", "creator")).alias("_b")
    return posts.filter(F.col("post_code").isNotNull()).groupBy("post_code").agg(best).select(
        "post_code", "_b.post_id", F.col("_b.title").alias("post_name"), "_b.creator")


# Reference SQL of dedupe_channels over a `channels` view (standard SQL, used by tests).
DEDUPE_CHANNELS_SQL = """
SELECT CAST(user_id AS VARCHAR) AS column_id,
       CASE kol_type WHEN 2 THEN 'star' WHEN 3 THEN 'magazine' WHEN 4 THEN 'brand' END AS module,
       MIN(nickname) AS nickname
FROM channels
WHERE status = 0 AND kol_type IN (2, 3, 4)
GROUP BY 1, 2
"""


def dedupe_channels(channels: DataFrame) -> DataFrame:
    kinds = F.create_map(*[x for k, v in params.CHANNEL_KINDS.items() for x in (F.lit(k), F.lit(v))])
    rows = channels.filter((F.col("status") == 0) & F.col("kol_type").isin(*params.CHANNEL_KINDS))
    return rows.groupBy(F.col("user_id").cast("string").alias("column_id"), kinds[F.col("kol_type")].alias("module")).agg(
        F.min("nickname").alias("nickname"))


def report_post_tryon_confirm(ctx: DataFrame, posts: DataFrame, first: _dt.date = params.FIRST_DAY,
                              last: _dt.date = params.LAST_DAY) -> DataFrame:
    rows = in_days(_confirm_rows(ctx), first, last)
    counts = _pv_uv(rows, ["dt", "post_code"])
    j = counts.join(dedupe_posts(posts), "post_code", "inner")
    return j.select("dt", "post_id", "post_code", "post_name", "creator", _zero("click_use_pv"), _zero("click_use_uv"),
                    ratio(_zero("click_use_pv"), _zero("click_use_uv")).alias("avg_click_use_count_per_user"))


def report_tryon_add_cart(spark: SparkSession, ctx: DataFrame, first: _dt.date = params.FIRST_DAY,
                          last: _dt.date = params.LAST_DAY) -> DataFrame:
    rows = in_days(ctx, first, last).filter(F.col("visitor_id").isNotNull() & F.col("event_name").isin("c_tryon", "c_add_cart"))
    pairs = rows.select("dt", "visitor_id", "event_name").distinct()
    counts = pairs.groupBy("dt").agg(
        F.count_if(F.col("event_name") == "c_tryon").alias("tryon_uv"),
        F.count_if(F.col("event_name") == "c_add_cart").alias("add_cart_uv"))
    j = day_spine(spark, first, last).join(counts, "dt", "left")
    return j.select("dt", _zero("tryon_uv"), _zero("add_cart_uv"),
                    ratio(_zero("add_cart_uv"), _zero("tryon_uv")).alias("add_cart_rate"))


def report_product_tryon(ctx: DataFrame, first: _dt.date = params.FIRST_DAY, last: _dt.date = params.LAST_DAY) -> DataFrame:
    rows = in_days(ctx, first, last).filter(present(F.col("product_code"))).select(
        "dt", F.col("product_code").alias("spu"), clean_sku("args_sku").alias("sku"), "event_name", "visitor_id",
        "raw_event_id", "args_page_key")
    name = F.col("event_name")
    kind = (
        F.when(name.isin("v_product_detail", "v_home_feeds") & F.col("visitor_id").isNotNull(), F.lit("x"))
        .when((name == "c_tryon") & (F.col("args_page_key") == "product_detail") & F.col("sku").isNotNull()
              & F.col("raw_event_id").isNotNull(), F.lit("t"))
        .when((name == "c_add_cart") & F.col("sku").isNotNull() & F.col("visitor_id").isNotNull(), F.lit("c"))
    )
    member = F.when(kind == "t", F.col("raw_event_id")).otherwise(F.col("visitor_id"))
    tagged = rows.select("dt", "spu", "sku", kind.alias("_k"), member.alias("_m")).filter(F.col("_k").isNotNull()).distinct()
    return tagged.groupBy("dt", "spu", "sku").agg(
        F.count_if(F.col("_k") == "x").alias("exposure_uv"),
        F.count_if(F.col("_k") == "t").alias("tryon_total_count"),
        F.count_if(F.col("_k") == "c").alias("add_cart_uv"))


# ---- home modules ----------------------------------------------------------------------------------

def report_home_module(spark: SparkSession, ctx: DataFrame, first: _dt.date = params.FIRST_DAY,
                       last: _dt.date = params.LAST_DAY, modules=params.HOME_MODULES) -> DataFrame:
    roles = home_module_roles(in_days(ctx, first, last), modules)
    vis = roles.filter(F.col("visitor_id").isNotNull()).select("dt", "module", "is_click", "visitor_id").distinct()
    uv = vis.groupBy("dt", "module").agg(
        F.count_if(~F.col("is_click")).alias("module_exposure_uv"),
        F.count_if(F.col("is_click")).alias("module_click_uv"))
    pv = (roles.filter(F.col("is_click") & F.col("raw_event_id").isNotNull()).select("dt", "module", "raw_event_id")
          .distinct().groupBy("dt", "module").agg(F.count(F.lit(1)).alias("click_pv")))
    grid = day_spine(spark, first, last).select("dt", F.explode(F.array(*[F.lit(m) for m in modules])).alias("module"))
    j = grid.join(uv, ["dt", "module"], "left").join(pv, ["dt", "module"], "left")
    return j.select(
        "dt", "module", _zero("module_exposure_uv"), _zero("module_click_uv"),
        ratio(_zero("module_click_uv"), _zero("module_exposure_uv")).alias("click_rate"),
        _zero("click_pv"),
        ratio(_zero("click_pv"), _zero("module_click_uv")).alias("avg_click_count_per_user"),
    )


def weighted_rate_rollup(home: DataFrame) -> DataFrame:
    """Exposure-weighted click rate per module over all days of a home-module report."""
    agg = home.groupBy("module").agg(
        F.sum("module_exposure_uv").cast("bigint").alias("exposure_uv"),
        F.sum(F.col("click_rate").cast("double") * F.col("module_exposure_uv")).alias("_w"))
    return agg.select("module", "exposure_uv", F.when(F.col("exposure_uv") > 0, F.col("_w") / F.col("exposure_uv"))
                      .otherwise(F.lit(0.0)).alias("click_rate"))


# ---- cross-source scorecard -------------------------------------------------------------------------

def report_investor(spark: SparkSession, videos: DataFrame, attributed: DataFrame, device_daily: DataFrame,
                    user_daily: DataFrame, items: DataFrame, first: _dt.date = params.FIRST_DAY,
                    last: _dt.date = params.LAST_DAY, as_of: _dt.date = params.AS_OF) -> DataFrame:
    """Videos, attributed downloads, devices, users, time spent, content click-through and user retention per day.

    Each source is reduced to one row per day before the day-grid joins, so the
    joins handle days, not events.
    """
    vid = videos.groupBy("dt").agg(
        F.count_distinct(F.when(F.col("is_new_video"), F.col("video_key"))).alias("new_video_count"),
        F.count_distinct(F.when(F.col("is_active_video"), F.col("video_key"))).alias("active_video_count"),
        F.sum("daily_view_increment").alias("new_video_view_count"))
    dev = device_daily.groupBy("dt").agg(
        F.count_distinct(F.when(F.col("is_new_device"), F.col("prop_device_id"))).alias("new_device_count"),
        F.count_distinct("prop_device_id").alias("active_device_count"),
        F.count_distinct(F.when(F.col("platform") != "h5", F.col("prop_device_id"))).alias("_app_devices"),
        F.sum("session_duration_sec").alias("_dur"))
    usr = user_daily.select("dt", F.col("prop_user_id").alias("visitor_id")).distinct()
    users = returners(usr, (1, 7))
    content = items.groupBy("dt").agg(F.sum("exposure_item_count").alias("_exp"), F.sum("click_item_count").alias("_clk"))
    j = (day_spine(spark, first, last).join(vid, "dt", "left").join(attributed, "dt", "left").join(dev, "dt", "left")
         .join(users, "dt", "left").join(content, "dt", "left"))
    views = F.coalesce("new_video_view_count", _z())
    active_v = F.coalesce("active_video_count", _z())
    downloads = F.coalesce("new_download_count", _z())
    active_d = F.coalesce("active_device_count", _z())
    cohort = F.coalesce("cohort_size", _z())
    exp = F.coalesce("_exp", _z())
    clk = F.coalesce("_clk", _z())
    return j.select(
        "dt", _zero("new_video_count"), active_v.alias("active_video_count"), views.alias("new_video_view_count"),
        ratio(views, active_v).alias("avg_video_view_count"),
        downloads.alias("new_download_count"),
        ratio(downloads, views).alias("play_download_conversion_rate"),
        ratio(downloads, active_v).alias("avg_video_download_conversion_count"),
        _zero("new_device_count"), active_d.alias("active_device_count"), cohort.alias("active_registered_user_count"),
        ratio(F.coalesce("_dur", F.lit(0.0)), F.coalesce("_app_devices", _z())).alias("avg_duration_sec"),
        ratio(exp, active_d).alias("avg_content_exposure_count"),
        ratio(clk, active_d).alias("avg_content_click_count"),
        ratio(clk, exp).alias("content_ctr"),
        mature_ratio(_zero("returned_1"), cohort, "dt", 1, as_of).alias("next_day_retention_rate"),
        mature_ratio(_zero("returned_7"), cohort, "dt", 7, as_of).alias("day_7_retention_rate"),
    )
