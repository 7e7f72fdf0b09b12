"""Store and attribution downloads: unified detail, daily totals and dense day grids."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import params

FIRST_DOWNLOAD = "1"
UPDATE = "7"
PLATFORMS = ("iOS", "Android")


def day_spine(spark: SparkSession, first: _dt.date, last: _dt.date, name: str = "dt") -> DataFrame:
    """One row per day from first to last; a generated range, never collected."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias(name))


# Typed sales lines as the SQL below reads them (DuckDB, table ios_sales_report):
# blank text is NULL, units an optionally signed integer, begin_date month/day/year.
_SALES_LINES_SQL = r"""
WITH raw AS (
  SELECT CASE WHEN regexp_full_match(coalesce(begin_date, ''), '[\s\x{00A0}\x0B]*') THEN NULL ELSE begin_date END AS b,
         CASE WHEN regexp_full_match(coalesce(units, ''), '[\s\x{00A0}\x0B]*') THEN NULL ELSE units END AS u,
         CASE WHEN regexp_full_match(coalesce(product_type_identifier, ''), '[\s\x{00A0}\x0B]*') THEN NULL
              ELSE product_type_identifier END AS product_type_identifier,
         CASE WHEN regexp_full_match(coalesce(device, ''), '[\s\x{00A0}\x0B]*') THEN NULL ELSE device END AS device,
         CASE WHEN regexp_full_match(coalesce(country_code, ''), '[\s\x{00A0}\x0B]*') THEN NULL
              ELSE country_code END AS country_code
  FROM ios_sales_report
), sales AS (
  SELECT CAST(try_strptime(b, '%m/%d/%Y') AS DATE) AS begin_date,
         CASE WHEN regexp_full_match(trim(u, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(u, ' ') AS BIGINT) END AS units,
         product_type_identifier, device, country_code
  FROM raw
)
"""

# Reference SQL for store_units_breakdown.
STORE_UNITS_BREAKDOWN_SQL = _SALES_LINES_SQL + """
SELECT begin_date, device, country_code,
       CASE product_type_identifier WHEN '1' THEN 'download' ELSE 'update' END AS kind,
       CAST(SUM(coalesce(units, 0)) AS BIGINT) AS units, COUNT(*) AS lines
FROM sales WHERE product_type_identifier IN ('1', '7')
GROUP BY ALL
"""

# Reference SQL for top_countries_by_downloads.
TOP_COUNTRIES_BY_DOWNLOADS_SQL = _SALES_LINES_SQL + """
SELECT country_code, units, CAST(row_number() OVER (ORDER BY units DESC, country_code ASC NULLS FIRST) AS INT) AS rank
FROM (SELECT country_code, CAST(SUM(coalesce(units, 0)) AS BIGINT) AS units
      FROM sales WHERE product_type_identifier = '1' GROUP BY country_code)
"""


def store_units_breakdown(sales: DataFrame) -> DataFrame:
    """Units and lines of first downloads and updates per day, device and country."""
    kind = F.when(F.col("product_type_identifier") == FIRST_DOWNLOAD, F.lit("download")).when(
        F.col("product_type_identifier") == UPDATE, F.lit("update"))
    return (
        sales.withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .groupBy("begin_date", "device", "country_code", "kind")
        .agg(F.sum(F.coalesce("units", F.lit(0))).cast("bigint").alias("units"),
             F.count(F.lit(1)).alias("lines"))
    )


def top_countries_by_downloads(sales: DataFrame) -> DataFrame:
    """Countries ranked by first-download units; the window runs over the per-country totals only."""
    totals = (
        sales.filter(F.col("product_type_identifier") == FIRST_DOWNLOAD)
        .groupBy("country_code")
        .agg(F.sum(F.coalesce("units", F.lit(0))).cast("bigint").alias("units"))
    )
    w = Window.orderBy(F.col("units").desc(), F.col("country_code").asc())
    return totals.withColumn("rank", F.row_number().over(w))


def build_download_detail(sales: DataFrame, installs: DataFrame, first: _dt.date = params.FIRST_DAY,
                          last: _dt.date = params.LAST_DAY) -> DataFrame:
    """Downloads per (dt, platform, country): store first-download units and store device installs."""
    ios = (
        sales.filter(F.col("product_type_identifier") == FIRST_DOWNLOAD)
        .filter(F.col("begin_date").between(F.lit(first), F.lit(last)))
        .groupBy(F.col("begin_date").alias("dt"), "country_code")
        .agg(F.sum(F.coalesce("units", F.lit(0))).cast("bigint").alias("new_download_count"))
        .select("dt", F.lit("iOS").alias("platform"), "country_code", "new_download_count",
                F.lit("app_store").alias("source"))
    )
    android = (
        installs.filter(F.col("date").between(F.lit(first), F.lit(last)))
        .groupBy(F.col("date").alias("dt"), F.col("country").alias("country_code"))
        .agg(F.sum(F.coalesce("daily_device_installs", F.lit(0))).cast("bigint").alias("new_download_count"))
        .select("dt", F.lit("Android").alias("platform"), "country_code", "new_download_count",
                F.lit("google_play").alias("source"))
    )
    return ios.unionByName(android)


def download_daily(detail: DataFrame) -> DataFrame:
    return detail.groupBy("dt", "platform").agg(F.sum("new_download_count").cast("bigint").alias("new_download_count"))


def densify_daily_metrics(spark: SparkSession, daily: DataFrame, first: _dt.date = params.FIRST_DAY,
                          last: _dt.date = params.LAST_DAY, platforms=PLATFORMS) -> DataFrame:
    """Every (day, platform) of the requested grid, zero-filled.

    The grid is days x platforms (a few hundred rows), generated on the
    executors; only that grid is crossed, never a data table.
    """
    grid = day_spine(spark, first, last).select("dt", F.explode(F.array(*[F.lit(p) for p in platforms])).alias("platform"))
    return grid.join(daily, ["dt", "platform"], "left").select(
        "dt", "platform", F.coalesce("new_download_count", F.lit(0)).cast("bigint").alias("new_download_count"))


def attributed_download_daily(spark: SparkSession, attributed: DataFrame, first: _dt.date = params.FIRST_DAY,
                              last: _dt.date = params.LAST_DAY) -> DataFrame:
    per_day = attributed.groupBy("dt").agg(F.sum("installs").alias("_n"))
    return day_spine(spark, first, last).join(per_day, "dt", "left").select(
        "dt", F.coalesce("_n", F.lit(0)).cast("bigint").alias("new_download_count"))


def ad_spend_daily(spend: DataFrame, attributed: DataFrame) -> DataFrame:
    """Ad spend per day and country, with the day's spend, attributed installs and cost per install.

    spend: dt, country_name, fee, impression, click. Installs name no country, so each of a day's
    rows shows those of the whole day. Unknown figures are skipped; a sum of none is NULL.
    """
    figures = [F.sum(c).alias(c) for c in ("fee", "impression", "click")]
    countries = spend.groupBy("dt", "country_name").agg(*figures)
    days = countries.groupBy("dt").agg(F.sum("fee").alias("day_fee"))
    installs = attributed.groupBy("dt").agg(F.sum("installs").alias("_installs"))
    count = F.coalesce("_installs", F.lit(0)).cast("bigint")
    return countries.join(days.join(installs, "dt", "left"), "dt").select(
        "dt", "country_name", "fee", "impression", "click", "day_fee", count.alias("day_installs"),
        F.when(count == 0, 0.0).otherwise(F.try_divide("day_fee", count)).alias("cost_per_install"))
