"""Delivered report files: store sales, store installs and attribution reports."""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .feeds import ANDROID_COUNTERS
from .tables import SCHEMAS

INSTALL_SCHEMA = ", ".join(["date string", "package_name string", "country string", *(f"{c} bigint" for c in ANDROID_COUNTERS)])


def read_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of tab-separated daily sales reports, gzipped or not, in the form of the sales table."""
    reader = spark.read.schema(SCHEMAS["ios_sales_report"]).options(header=True, sep="\t", escape='"')
    return reader.csv(folder)


def read_install_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of monthly UTF-16 install reports; counters that older files lack are NULL, a blank country is empty."""
    reader = spark.read.schema(INSTALL_SCHEMA).options(header=True, encoding="UTF-16", multiLine=True, escape='"')
    rows = reader.csv(folder).withColumn("country", F.coalesce("country", F.lit("")))
    return rows.select(F.url_decode("_metadata.file_name").alias("source_file"), "*")


# ---- attribution reports, whose headers differ ------------------------------------------------------

REQUIRED = ("date", "installs")


def header_positions(header: str) -> dict[str, int]:
    """Where each known column stands in a header line; case, padding and a byte-order mark don't matter."""
    names = [n.strip().lower() for n in next(csv.reader([header.removeprefix("\ufeff")]), [])]
    out = {c: names.index(c) for c in REQUIRED if c in names}
    for column, texts in {"media_source": ("media source", "media_source"), "campaign": ("campaign",)}.items():
        found = [i for i, n in enumerate(names) if any(t in n for t in texts)]
        if found:
            out[column] = found[0]
    return out


def _file_part(path: str, back: int) -> Column:
    return F.url_decode(F.element_at(F.split(path, "/"), -back))


def read_attribution_files(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Rows of the attribution reports below `root`, and the files refused: path and missing columns.

    Files lie at <platform>/<app id>/<yyyyMMddTHHmmss of the fetch>.csv. One that lacks a
    required column gives no rows. All files with one header are read together.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(root).select("value", "_metadata.*", F.monotonically_increasing_id().alias("at"))
    first = text.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "at").alias("header"))
    layouts = first.groupBy("header").agg(F.collect_list("file_path").alias("files")).collect()  # few headers; paths only
    parts, refused = [], []
    for header, files in layouts:
        at = header_positions(header)
        if missing := [c for c in REQUIRED if c not in at]:
            refused += [(f, ", ".join(missing)) for f in files]
            continue
        width = len(next(csv.reader([header])))
        reader = spark.read.schema(", ".join(f"c{i} string" for i in range(width))).options(header=True, multiLine=True, escape='"')
        texts = {c: F.trim(F.col(f"c{at[c]}")) if c in at else F.lit(None).cast("string") for c in (*REQUIRED, "media_source", "campaign")}
        parts.append(reader.csv(files).select(*(F.when(t != "", t).alias(c) for c, t in texts.items()), F.col("_metadata.file_path").alias("path")))
    empty = spark.createDataFrame([], "date string, installs string, media_source string, campaign string, path string")
    rows = reduce(DataFrame.union, parts, empty)
    fetched = F.to_timestamp_ntz(F.regexp_extract(_file_part("path", 1), r"^(\d{8}T\d{6})\.csv$", 1), F.lit("yyyyMMdd'T'HHmmss"))
    return rows.select(
        _file_part("path", 3).alias("platform"), _file_part("path", 2).alias("app_id"), F.lit(None).cast("string").alias("report_timezone"),
        fetched.alias("fetched_at"), "date", "media_source", "campaign", "installs",
    ), spark.createDataFrame(refused, "path string, missing string")
