"""Erased users and redelivered files leave the warehouse as if they had never arrived."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dayloom.operators.redelivery import different_lines, redelivered_files
from dayloom.plans import pipeline as P
from dayloom.plans.warehouse import STAMP, Warehouse
from dayloom.session import new_work_dir
from dayloom.sources.tables import SCHEMAS, Tables

RUN, LATER = dt.datetime(2025, 1, 3), dt.datetime(2025, 1, 4)
DERIVED = (P.DEVICE_FIRST, P.USER_FIRST, P.DEVICE_DAILY, P.USER_DAILY, P.ITEMS_DAILY)


@pytest.fixture(scope="module")
def tables(spark, small):
    t = Tables(spark, small)
    few = t.app_log.where(F.col("oss_key").contains("/2024-11-0"))  # a few days' files, for speed
    return t, few


def build(spark, lines, t, label):
    wh = Warehouse(spark, new_work_dir(spark, label))
    P.seed_ledger(wh, spark.createDataFrame([], SCHEMAS["file_ledger"]))
    P.ingest(wh, lines, RUN)
    P.build_detail(wh, t.app_users, t.tenant_domains, RUN)
    P.refresh_summaries(wh, RUN)
    return wh


def assert_same(one, two, tables=(P.RAW, P.REJECTS, P.DETAIL, *DERIVED)):
    for name in tables:
        a, b = (wh.table(name).drop(STAMP) for wh in (one, two))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name


def made_up_lines(spark, files):
    """Log lines made up for the test: one for each letter of a file's text."""
    rows = [(key, n, i, None, letter, None, None, None, None, None) for n, (key, text) in enumerate(files.items()) for i, letter in enumerate(text)]
    return spark.createDataFrame(rows, SCHEMAS["app_log"])


def test_copies_and_parts_of_other_files_are_found(spark):
    files = {"b": "abc", "a": "cab", "aa": "abcc", "part": "ab", "whole": "abcd", "w2": "abcde", "w1": "abcdf", "lone": "xa", "z": "x"}
    got = {r.oss_key: r.copy_of for r in redelivered_files(made_up_lines(spark, files)).collect()}
    rank = {k: (len(k), k) for k in files}

    def superfluous(k):
        return any(set(files[k]) < set(files[o]) or set(files[k]) == set(files[o]) and rank[o] < rank[k] for o in files)

    staying = [k for k in files if not superfluous(k)]
    assert got == {k: None if k in staying else min((o for o in staying if set(files[k]) <= set(files[o])), key=rank.get) for k in files}
    assert got["b"] == got["a"] == "w1" and got["z"] == "lone"


def test_lines_are_compared_by_short_hashes(spark):
    lines = different_lines(spark.createDataFrame([("a", 1, "x"), ("a", 2, "x"), ("b", 1, "x"), ("b", 2, None)], "oss_key string, line_no int, args string"))
    got = sorted((r.oss_key, len(r.line)) for r in lines.collect())
    assert dict(lines.dtypes)["line"] == "binary" and got == [("a", 32), ("b", 32), ("b", 32)]


def test_a_first_day_that_moves_is_shown_on_every_day(spark, tables):
    """The first line of a device arrives last; the summaries of its other days must name the new first day."""
    t, lines = tables
    wh = build(spark, lines, t, "late")
    device, first = wh.table(P.DEVICE_DAILY).groupBy("prop_device_id").agg(F.min("dt"), F.count_distinct("dt").alias("n")).orderBy(F.desc("n")).first()[:2]
    new = wh.table(P.DETAIL).where((F.col("prop_device_id") == device) & (F.col("dt") == F.lit(first))).limit(1)
    early = first - dt.timedelta(days=9)
    wh.append(P.DETAIL, wh.stamp(new.withColumn("dt", F.lit(early)), LATER).checkpoint())
    P.refresh_summaries(wh, LATER)
    assert {r[0] for r in wh.table(P.DEVICE_DAILY).where(F.col("prop_device_id") == device).select("first_active_date").collect()} == {early}
