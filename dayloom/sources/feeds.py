"""Delivered report feeds -> typed tables: store sales, store installs, attribution, ad spend.

Each feed is restated by later deliveries (a sales day is reloaded, a monthly
install file repeats days of the previous month, an attribution fetch covers
the 30 days before it, an ad-spend day is fetched again). Loading the
deliveries one by one in order, each replacing the days it covers, is
equivalent to one set-based rule: a row survives when no later delivery of
the same feed covers its day. That rule is a join against the newest delivery
of each day, so a full reload is one pass.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import blank_to_null

IOS_COLUMNS = (
    "begin_date", "end_date", "units", "product_type_identifier", "developer_proceeds", "customer_price",
    "country_code", "device", "sku", "apple_identifier", "title", "version", "customer_currency",
)

ANDROID_COUNTERS = (
    "daily_device_installs", "daily_device_uninstalls", "daily_device_upgrades", "total_user_installs",
    "daily_user_installs", "daily_user_uninstalls", "active_device_installs", "install_events",
    "update_events", "uninstall_events",
)

# Declared schema of an ad-spend payload; numbers are read as text first so a
# quoted number or junk in one field cannot void the whole payload.
AD_SPEND_PAYLOAD = (
    "code string, data struct<data_list: array<struct<country_name: string, fee: string, "
    "impression: string, click: string>>>"
)


# Reference SQL (DuckDB, table android_installs) for load_android_installs: a
# row stays unless a file of a later month for its package spans its date.
LOAD_ANDROID_INSTALLS_SQL = r"""
WITH rows AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS d,
         regexp_extract(source_file, '_([0-9]{6})_country\.csv$', 1) AS m
  FROM android_installs
), ranges AS (
  SELECT package_name AS pkg, m, MIN(d) AS lo, MAX(d) AS hi
  FROM rows WHERE d IS NOT NULL GROUP BY package_name, m
)
SELECT d AS date, package_name, country, daily_device_installs, daily_device_uninstalls,
       daily_device_upgrades, total_user_installs, daily_user_installs, daily_user_uninstalls,
       active_device_installs, install_events, update_events, uninstall_events
FROM rows r
WHERE d IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ranges g
                  WHERE g.pkg = r.package_name AND g.m > r.m AND r.d BETWEEN g.lo AND g.hi)
"""


def _integer_text(c: Column) -> Column:
    """bigint of text holding an optionally signed integer (after trimming); NULL otherwise."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def typed_sales(sales: DataFrame) -> DataFrame:
    """All columns of sales lines: blanks to NULL, month/day/year dates, numeric units and amounts."""
    clean = {c: blank_to_null(F.col(c)) for c in sales.columns}
    cols = {
        "begin_date": F.try_to_date(clean["begin_date"], "M/d/yyyy"),
        "end_date": F.try_to_date(clean["end_date"], "M/d/yyyy"),
        "units": _integer_text(clean["units"]),
        "product_type_identifier": clean["product_type_identifier"],
        "developer_proceeds": F.trim(clean["developer_proceeds"]).try_cast("double"),
        "customer_price": F.trim(clean["customer_price"]).try_cast("double"),
    }
    return sales.select(*[cols.get(c, clean[c]).alias(c) for c in sales.columns])


def load_ios_sales(sales: DataFrame) -> DataFrame:
    """The typed columns of sales lines that reports use."""
    return typed_sales(sales).select(*IOS_COLUMNS)


def day_coverage(ranges: DataFrame, keys: tuple[str, ...], day: str) -> DataFrame:
    """The newest delivery that covers each day: keys, day and newest.

    ranges: keys, delivery (files' months or fetch times, in order), first and last day.
    """
    days = ranges.select(*keys, "delivery", F.explode(F.sequence("first", "last")).alias(day))
    return days.groupBy(*keys, day).agg(F.max("delivery").alias("newest"))


def not_restated(rows: DataFrame, coverage: DataFrame, keys: tuple[str, ...], day: str) -> DataFrame:
    """Rows (with their delivery) whose day no later delivery covers."""
    later = [rows[c] == coverage[c] for c in (*keys, day)] + [coverage["newest"] > rows["delivery"]]
    return rows.join(coverage, reduce(and_, later), "left_anti")


def _file_month(source_file: Column) -> Column:
    return F.regexp_extract(source_file, r"_(\d{6})_country\.csv$", 1)


INSTALL_KEYS = ("package_name",)


def typed_installs(installs: DataFrame) -> DataFrame:
    """Install rows with a valid date, and the month of their file as delivery."""
    date = F.when(F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date("date", "yyyy-MM-dd"))
    return installs.select(
        date.alias("date"), "package_name", "country", *[F.col(c).cast("bigint") for c in ANDROID_COUNTERS],
        _file_month(F.col("source_file")).alias("delivery"),
    ).filter(F.col("date").isNotNull())


def install_ranges(rows: DataFrame) -> DataFrame:
    """The days that each monthly file covers, from its least to its greatest date."""
    return rows.groupBy(*INSTALL_KEYS, "delivery").agg(F.min("date").alias("first"), F.max("date").alias("last"))


def load_android_installs(installs: DataFrame) -> DataFrame:
    """One row per (date, package, country) from the newest monthly file whose date range covers the day."""
    rows = typed_installs(installs)
    return not_restated(rows, day_coverage(install_ranges(rows), INSTALL_KEYS, "date"), INSTALL_KEYS, "date").drop("delivery")


def installs_count(text: Column) -> Column:
    """Attribution installs: commas removed, truncated toward zero; blank or NULL is 0."""
    t = F.trim(F.regexp_replace(text, ",", ""))
    return F.when(text.isNull() | (t == ""), F.lit(0).cast("bigint")).otherwise(
        t.try_cast("decimal(38,9)").cast("bigint"))


ATTRIBUTION_KEYS = ("platform", "app_id")


def typed_attribution(rows: DataFrame) -> DataFrame:
    """Attribution rows with a date, a number of installs, the row as JSON and their fetch time as delivery."""
    raw = F.to_json(
        F.struct(F.col("campaign"), F.col("date"), F.col("installs"), F.col("media_source")),
        {"ignoreNullFields": "false"},
    )
    return rows.select(
        F.try_to_date("date", "yyyy-MM-dd").alias("dt"), "platform", "app_id", "media_source", "campaign",
        installs_count(F.col("installs")).alias("installs"), "report_timezone", "fetched_at", raw.alias("raw_row_json"),
        F.col("fetched_at").alias("delivery"),
    )


def fetch_ranges(rows: DataFrame, window_days: int) -> DataFrame:
    """The days that each fetch covers: the window ending on its own UTC day."""
    fetches = rows.select(*ATTRIBUTION_KEYS, "delivery").distinct().withColumn("last", F.to_date("delivery"))
    return fetches.withColumn("first", F.date_sub("last", window_days - 1))


def load_attributed_installs(rows: DataFrame, window_days: int = 30) -> DataFrame:
    """Rows of the latest fetch covering their date, per platform and app.

    A fetch covers the `window_days` dates ending on its own UTC day; a row
    stays unless a later fetch of the same platform and app covers its date.
    """
    typed = typed_attribution(rows)
    coverage = day_coverage(fetch_ranges(typed, window_days), ATTRIBUTION_KEYS, "dt")
    return not_restated(typed, coverage, ATTRIBUTION_KEYS, "dt").drop("delivery")


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """The newest fetch of each reported day."""
    latest = fetches.groupBy("report_day").agg(F.max(F.struct("fetched_at", "payload")).alias("_l"))
    return latest.select("report_day", "_l.*")


def load_ad_spend(fetches: DataFrame) -> DataFrame:
    """One row per country of each day's latest fetch; error payloads give no rows."""
    parsed = latest_fetches(fetches).select("report_day", F.from_json("payload", AD_SPEND_PAYLOAD).alias("_p"))
    rows = parsed.select("report_day", F.explode("_p.data.data_list").alias("_r"))
    return rows.select(
        F.col("report_day").cast("timestamp_ntz").alias("date"),
        F.col("_r.country_name").alias("country_name"),
        F.trim("_r.fee").try_cast("double").alias("fee"),
        _integer_text(F.col("_r.impression")).alias("impression"),
        _integer_text(F.col("_r.click")).alias("click"),
    )
