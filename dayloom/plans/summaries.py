"""Daily summaries and first-active dimensions over the detail table.

Every summary is a two-level aggregation: rows are first collapsed to one per
logical event (so item explosion never inflates a count), then summed per
key. Both levels aggregate partially before their shuffle, so a hot device
(one demo device sends a tenth of all lines) is combined map-side instead of
landing whole in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import params
from ..functions.columns import item_key, present


def in_days(df: DataFrame, first: _dt.date | None, last: _dt.date | None) -> DataFrame:
    """Rows whose dt lies in [first, last]; None leaves that end open (NULL days always drop)."""
    cond = F.col("dt").isNotNull()
    if first is not None:
        cond = cond & (F.col("dt") >= F.lit(first))
    if last is not None:
        cond = cond & (F.col("dt") <= F.lit(last))
    return df.filter(cond)


def first_active(ctx: DataFrame, key: str) -> DataFrame:
    """Earliest business day per non-empty id (compared exactly)."""
    return (
        ctx.filter(present(F.col(key)) & F.col("dt").isNotNull())
        .groupBy(key)
        .agg(F.min("dt").alias("first_active_date"))
    )


def merge_first_active(existing: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Upsert: a row changes only when the batch day is earlier. Adds `changed` (inserted or moved)
    and `previous_date` (the displaced day, NULL for inserts)."""
    if existing is None:
        return batch.withColumn("changed", F.lit(True)).withColumn("previous_date", F.lit(None).cast("date"))
    old = existing.select(F.col(key), F.col("first_active_date").alias("_old"))
    new = batch.select(F.col(key), F.col("first_active_date").alias("_new"))
    j = old.join(new, key, "full")
    moved = F.col("_new").isNotNull() & (F.col("_old").isNull() | (F.col("_new") < F.col("_old")))
    return j.select(
        key,
        F.least("_old", "_new").alias("first_active_date"),
        moved.alias("changed"),
        F.when(moved, F.col("_old")).alias("previous_date"),
    )


def _event_level(ctx: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (keys, logical event): consume flag and the greatest launch duration."""
    ek = F.coalesce(F.col("raw_event_id"), F.col("hash_id"))
    consume = F.col("event_name").isin(*params.CONSUME) & F.col("raw_event_id").isNotNull()
    launch = F.when(
        (F.col("event_name") == "app_launch") & F.col("args_session_duration").isNotNull(),
        F.col("args_session_duration"),
    )
    return ctx.groupBy(*keys, ek.alias("_ek")).agg(
        F.max(consume.cast("int")).alias("_consume"), F.max(launch).alias("_dur")
    )


def activity_daily(ctx: DataFrame, key: str, dims: DataFrame, first: _dt.date, last: _dt.date,
                   with_duration: bool) -> DataFrame:
    keys = ["dt", key, "platform"]
    rows = in_days(ctx, first, last).filter(present(F.col(key)))
    ev = _event_level(rows, keys)
    aggs = [F.coalesce(F.sum("_consume"), F.lit(0)).cast("bigint").alias("content_consume_count")]
    if with_duration:
        aggs.append(F.coalesce((F.sum("_dur") / 1000).cast("double"), F.lit(0.0)).alias("session_duration_sec"))
    daily = ev.groupBy(*keys).agg(*aggs)
    return daily.join(dims.select(key, "first_active_date"), key, "left")


def device_daily(ctx: DataFrame, first_active_devices: DataFrame, first: _dt.date = params.FIRST_DAY,
                 last: _dt.date = params.LAST_DAY) -> DataFrame:
    d = activity_daily(ctx, "prop_device_id", first_active_devices, first, last, True)
    return d.select(
        "dt", "prop_device_id", "platform", "first_active_date",
        (F.col("first_active_date") == F.col("dt")).alias("is_new_device"),
        "content_consume_count", "session_duration_sec",
    )


def user_daily(ctx: DataFrame, first_active_users: DataFrame, first: _dt.date = params.FIRST_DAY,
               last: _dt.date = params.LAST_DAY) -> DataFrame:
    d = activity_daily(ctx, "prop_user_id", first_active_users, first, last, False)
    return d.select(
        "dt", "prop_user_id", "platform", "first_active_date",
        (F.col("first_active_date") == F.col("dt")).alias("is_new_user"),
        "content_consume_count",
    )


def content_item_device_daily(ctx: DataFrame, first: _dt.date = params.FIRST_DAY,
                              last: _dt.date = params.LAST_DAY) -> DataFrame:
    """Distinct (raw event, item key) exposed in feeds and clicked, per day and device."""
    rows = in_days(ctx, first, last).filter(present(F.col("prop_device_id")))
    fam = F.when(F.col("event_name").isin(*params.FEED), F.lit("x")).when(
        F.col("event_name").isin(*params.CONSUME), F.lit("c"))
    pairs = (
        rows.select("dt", "prop_device_id", "raw_event_id", item_key().alias("_item"), fam.alias("_fam"))
        .filter(F.col("_fam").isNotNull() & F.col("raw_event_id").isNotNull() & F.col("_item").isNotNull())
        .distinct()
    )
    return pairs.groupBy("dt", "prop_device_id").agg(
        F.count_if(F.col("_fam") == "x").alias("exposure_item_count"),
        F.count_if(F.col("_fam") == "c").alias("click_item_count"),
    )
