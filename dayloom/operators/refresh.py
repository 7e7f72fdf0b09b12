"""Incremental-refresh operators: which days to recompute, and the file ledger.

A refresh never recomputes everything. It compares write stamps: source rows
written after the least recently refreshed target was last written mark
their days as changed. Retention reports also look back: a day whose cohort
gains a return day (1, 7 or 30 days later) is refreshed with it. Only short
date lists and single watermark values reach the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import params
from ..plans.downloads import day_spine

EPOCH = _dt.datetime(1970, 1, 1)


def watermark(targets: list[DataFrame | None], stamp: str = "update_time") -> _dt.datetime:
    """The least of the targets' newest stamps; a missing or empty target counts as 1970-01-01."""
    marks = []
    for t in targets:
        if t is None:
            marks.append(EPOCH)
            continue
        newest = t.agg(F.max(stamp)).first()[0]
        marks.append(newest if newest is not None else EPOCH)
    return min(marks) if marks else EPOCH


def changed_dates(source: DataFrame, targets: list[DataFrame | None], cap: _dt.date | None = None,
                  day: str = "dt", stamp: str = "update_time") -> DataFrame:
    """Distinct source days with rows stamped strictly after the targets' watermark, at most `cap`."""
    wm = watermark(targets, stamp)
    rows = source.filter(F.col(stamp) > F.lit(wm).cast(source.schema[stamp].dataType)).filter(F.col(day).isNotNull())
    if cap is not None:
        rows = rows.filter(F.col(day) <= F.lit(cap))
    return rows.select(F.col(day).alias("dt")).distinct()


def shifted(days: DataFrame, offsets) -> DataFrame:
    """Each day minus each offset."""
    return days.select(F.explode(F.array(*[F.date_sub("dt", int(n)) for n in offsets])).alias("dt"))


def report_refresh_dates(device_days: DataFrame, device_changed: DataFrame, user_changed: DataFrame,
                         as_of: _dt.date = params.AS_OF) -> DataFrame:
    """One day list for every report.

    - as_of and as_of-1 when the device summary has them (today's partial day);
    - changed device days and those minus 1, 7 and 30 (their cohorts gained returners);
    - changed user days minus 1 and 7;
    - as_of-2, as_of-8 and as_of-31, whose retention cohorts matured today.
    Days before all data still appear; nothing after as_of does.
    """
    today = device_days.select("dt").filter(F.col("dt").isin(as_of, as_of - _dt.timedelta(days=1))).distinct()
    dev = device_changed.select("dt")
    spark = device_days.sparkSession
    matured = spark.createDataFrame(
        [(as_of - _dt.timedelta(days=n + 1),) for n in params.RETENTION_OFFSETS], "dt date")
    parts = [today, dev, shifted(dev, params.RETENTION_OFFSETS),
             shifted(user_changed.select("dt"), params.RETENTION_OFFSETS[:2]), matured]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("dt").isNotNull() & (F.col("dt") <= F.lit(as_of))).distinct()


def lookback_dates(spark: SparkSession, download_detail: DataFrame, as_of: _dt.date = params.AS_OF) -> DataFrame:
    """Restatement windows per feed: (feed, dt).

    download: store days present in [as_of-90, as_of-1]; video and attribution:
    every day of [as_of-29, as_of]; ios_file: every UTC day of [as_of-7, as_of].
    """
    d = _dt.timedelta
    lo = as_of - d(days=params.DOWNLOAD_LOOKBACK_DAYS)
    downloads = (download_detail.filter(F.col("dt").between(F.lit(lo), F.lit(as_of - d(days=1))))
                 .select(F.lit("download").alias("feed"), "dt").distinct())
    window = day_spine(spark, as_of - d(days=params.VIDEO_WINDOW_DAYS - 1), as_of)
    attr = day_spine(spark, as_of - d(days=params.ATTRIBUTION_WINDOW_DAYS - 1), as_of)
    ios = day_spine(spark, as_of - d(days=params.IOS_FILE_WINDOW_DAYS - 1), as_of)
    return (
        downloads
        .unionByName(window.select(F.lit("video").alias("feed"), "dt"))
        .unionByName(attr.select(F.lit("attribution").alias("feed"), "dt"))
        .unionByName(ios.select(F.lit("ios_file").alias("feed"), "dt"))
    )


# ---- file ledger -----------------------------------------------------------------------------------

LEDGER_FLAGS = ("record_state", "analyze_state", "device_info_analyze_state", "first_pay_state")


def register_files(ledger: DataFrame, arrived_keys: DataFrame) -> DataFrame:
    """Add arrived keys missing from the ledger with record_state 1 and the other flags 0.

    Keys compare exactly; the ledger keeps one row per key.
    """
    keys = arrived_keys.select("oss_key").filter(F.col("oss_key").isNotNull()).distinct()
    new = keys.join(ledger.select("oss_key"), "oss_key", "left_anti").select(
        "oss_key", F.lit(1).alias("record_state"), F.lit(0).alias("analyze_state"),
        F.lit(0).alias("device_info_analyze_state"), F.lit(0).alias("first_pay_state"))
    return ledger.select("oss_key", *LEDGER_FLAGS).unionByName(new)


def pending_keys(ledger: DataFrame) -> DataFrame:
    """Keys of log files whose detail rows are not built yet."""
    return ledger.filter((F.col("analyze_state") == 0) & F.col("oss_key").contains(".log")).select("oss_key")


def mark_files(ledger: DataFrame, keys: DataFrame, analyze_state: int) -> DataFrame:
    """Set analyze_state for the listed keys; other flags and other keys are unchanged."""
    hit = keys.select(F.col("oss_key").alias("_k"), F.lit(True).alias("_hit")).distinct()
    j = ledger.join(hit, ledger["oss_key"] == F.col("_k"), "left")
    state = F.when(F.col("_hit"), F.lit(analyze_state)).otherwise(F.col("analyze_state"))
    return j.select("oss_key", "record_state", state.cast("int").alias("analyze_state"),
                    "device_info_analyze_state", "first_pay_state")


def mark_analysed(ledger: DataFrame, scanned_keys: DataFrame) -> DataFrame:
    """Pending log files that the detail build scanned become analysed (analyze_state 1)."""
    done = pending_keys(ledger).join(scanned_keys.select("oss_key").distinct(), "oss_key", "left_semi")
    return mark_files(ledger, done, 1)


# ---- purge ---------------------------------------------------------------------------------------------

def file_date_segment(key: F.Column) -> F.Column:
    """The date segment of a log path (its second segment, verbatim)."""
    return F.get(F.split(key, "/"), 1)


def purge_rows(df: DataFrame, file_date: _dt.date | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Rows that remain after removing files of `file_date` (by path segment) and the listed keys."""
    out = df
    if file_date is not None:
        seg = file_date_segment(F.col("oss_key"))
        out = out.filter(seg.isNull() | (seg != F.lit(file_date.isoformat())))
    if keys is not None:
        out = out.join(keys.select("oss_key").distinct(), "oss_key", "left_anti")
    return out


def purged_keys(df: DataFrame, file_date: _dt.date | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Distinct keys of the files a purge removes (those present in `df`)."""
    ks = df.select("oss_key").distinct()
    parts = []
    if file_date is not None:
        parts.append(ks.filter(file_date_segment(F.col("oss_key")) == F.lit(file_date.isoformat())))
    if keys is not None:
        parts.append(ks.join(keys.select("oss_key").distinct(), "oss_key", "left_semi"))
    if not parts:
        return ks.limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
