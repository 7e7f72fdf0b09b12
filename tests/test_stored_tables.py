"""Stored tables keep what a write does not name, in any session; repeated jobs double nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dayloom.functions.items import item_list
from dayloom.functions.referral import BASE62_DIGITS, referral_user_id
from dayloom.functions.zones import business_date, event_instant
from dayloom.plans import pipeline as P
from dayloom.plans.warehouse import OVERWRITE_MODE, STAMP, Warehouse
from dayloom.session import new_work_dir
from dayloom.sources.tables import SCHEMAS, read_table

D = dt.date
T1, T2 = dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 2)


@pytest.fixture
def wh(spark):
    """A warehouse in a session whose overwrites replace whole tables, as Spark's default is."""
    old = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "static")
    yield Warehouse(spark, new_work_dir(spark, "test-wh"))
    assert spark.conf.get(OVERWRITE_MODE) == "static"
    spark.conf.set(OVERWRITE_MODE, old)


def rows(spark, *values):
    return spark.createDataFrame(values, "oss_key string, v int, dt date")


def stored(wh, table="t"):
    return sorted(r.v for r in wh.table(table).collect())


def test_other_days_survive_and_listed_ones_are_emptied(spark, wh):
    wh.replace_partitions("t", rows(spark, ("a", 1, D(2024, 11, 1)), ("a", 2, D(2024, 11, 2)), ("a", 3, None)))
    wh.replace_partitions("t", rows(spark, ("a", 4, D(2024, 11, 3))))
    assert stored(wh) == [1, 2, 3, 4]
    wh.replace_partitions("t", rows(spark, ("a", 5, D(2024, 11, 1))), [D(2024, 11, 1), D(2024, 11, 2), None])
    assert stored(wh) == [4, 5]


def test_a_purge_leaves_no_undated_rows(spark, wh):
    key = "a/2024-11-03/x.log"
    wh.append(P.RAW, spark.createDataFrame([(key, 1, D(2024, 11, 3))], "oss_key string, line_no int, oss_key_date date"), ["oss_key_date"])
    wh.append(P.DETAIL, rows(spark, (key, 1, D(2024, 11, 3)), (key, 2, None)), ["dt"])
    P.seed_ledger(wh, spark.createDataFrame([(key, 1, 1, 0, 0)], "oss_key string, record_state int, analyze_state int, device_info_analyze_state int, first_pay_state int"))
    assert [r.oss_key for r in P.purge_files(wh, file_date=D(2024, 11, 3)).collect()] == [key]
    assert stored(wh, P.DETAIL) == [] and wh.table(P.RAW).count() == 0


def test_only_changed_days_get_a_new_stamp(spark, wh):
    days = [D(2025, 1, n) for n in range(1, 5)]
    first = rows(spark, *(("a", n, d) for n, d in enumerate(days)))
    wh.replace_changed("t", first, T1, days[0], days[-1])
    # The second day changes and the third has no rows any more.
    wh.replace_changed("t", rows(spark, ("a", 0, days[0]), ("a", 9, days[1]), ("a", 3, days[3])), T2, days[0], days[-1])
    assert {(r.dt, r.v, r[STAMP]) for r in wh.table("t").collect()} == {(days[0], 0, T1), (days[1], 9, T2), (days[3], 3, T1)}


def test_ingest_can_be_repeated(spark, wh, small):
    from dayloom.sources.tables import Tables

    t = Tables(spark, small)
    spark.conf.set(OVERWRITE_MODE, "static")
    P.seed_ledger(wh, t.file_ledger)
    P.ingest(wh, t.app_log, T1, register_files=False)
    raw, rejects = wh.table(P.RAW).count(), wh.table(P.REJECTS).count()
    P.ingest(wh, t.app_log, T2)
    assert (wh.table(P.RAW).count(), wh.table(P.REJECTS).count()) == (raw, rejects)


def test_first_days_keep_their_stamp(spark, wh):
    def seen(*values):
        return spark.createDataFrame(values, "id string, dt date")

    P._merge_first(wh, "first", seen(("a", D(2025, 1, 2)), ("b", D(2025, 1, 2))), "id", T1)
    P._merge_first(wh, "first", seen(("a", D(2025, 1, 3)), ("b", D(2025, 1, 1)), ("c", D(2025, 1, 3))), "id", T2)
    got = {r.id: (r.first_active_date.day, r[STAMP]) for r in wh.table("first").collect()}
    assert got == {"a": (2, T1), "b": (1, T2), "c": (3, T2)}


def test_month_days():
    days = P.month_days([D(2024, 12, 5), D(2025, 1, 2)], D(2025, 1, 3))
    assert len(days) == 34 and days[0] == D(2024, 12, 1) and days[-1] == D(2025, 1, 3)


def test_zone_names_and_offsets(spark):
    zones = {"EST": 5, "MST": 7, "HST": 10, "ROC": -8, "GMT+18:00": -18, "GMT+19:00": None, "+18:30": None, "Mars/Base": None}
    wall = F.lit("2024-12-10 00:30:00").cast("timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session in ("UTC", "America/Toronto"):
            spark.conf.set("spark.sql.session.timeZone", session)
            found = spark.createDataFrame([(z,) for z in zones], "z string").select("z", F.unix_timestamp(event_instant(wall, F.col("z"))), business_date(wall, F.col("z"), "UTC"))
            for z, seconds, day in found.collect():
                hours = zones[z]
                assert (seconds is None) == (day is None) == (hours is None)
                if hours is not None:
                    assert seconds == 1733790600 + 3600 * hours
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_base62_codes_of_negative_ids(spark):
    def code(number):
        digits, rest = "", number % 2**64
        while rest:
            rest, digit = divmod(rest, 62)
            digits = BASE62_DIGITS[digit] + digits
        return "6" + digits

    ids = [-1, -2, -300, -(2**63), 5, 2**63 - 1, 2**40]
    found = spark.createDataFrame([(code(i),) for i in ids], "c string").select(referral_user_id(F.col("c"), 0)).collect()
    assert [r[0] for r in found] == [str(i) for i in ids]


def test_item_numbers_stay_as_written(spark):
    texts = ["[1.50, 1e3, \"a, 2.50\", 7]", "[7, 8]", "[true, null]"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(item_list(F.col("t"))["items"]).collect()
    assert [r[0] for r in found] == [["1.50", "1e3", "a, 2.50", "7"], ["7", "8"], ["true", None]]


def _lines(spark, *rows):
    """Made-up log lines: file, position, client zone and whether the line is sound."""
    return spark.createDataFrame(
        [(k, 5, no, "1730000000000", "c_like", "s", "CA", ("d1", "7", "ios", *[None] * 5, "ai_fashion", zone, None) if sound else None, None, None)
         for k, no, zone, sound in rows], SCHEMAS["app_log"])


def test_a_purged_file_with_a_refused_line_stays_pending(spark, wh, small):
    dims = [read_table(spark, small, n) for n in ("app_users", "tenant_domains")]
    a, b = (f"archived/2024-10-27/{k}.log" for k in "ab")
    P.seed_ledger(wh, spark.createDataFrame([], SCHEMAS["file_ledger"]))
    P.ingest(wh, _lines(spark, (a, 0, None, True), (a, 1, None, False), (b, 0, None, False)), dt.datetime(2024, 11, 1))
    P.build_detail(wh, *dims, dt.datetime(2024, 11, 1))

    def states():
        return {r.oss_key: r.analyze_state for r in wh.table(P.LEDGER).collect()}

    assert states() == {a: 1, b: 1}
    P.purge_files(wh, keys=spark.createDataFrame([(a,)], "oss_key string"))
    P.build_detail(wh, *dims, dt.datetime(2024, 11, 2))
    assert states() == {a: 0, b: 1} and [r.oss_key for r in wh.table(P.REJECTS).collect()] == [b]


def test_a_large_batch_is_built_in_runs_of_file_dates(spark, wh, small, monkeypatch):
    dims = [read_table(spark, small, n) for n in ("app_users", "tenant_domains")]
    files = [f"archived/2024-10-{k}.log" for k in ("26/a", "26/b", "27/c", "28/d", "29/e")]
    P.seed_ledger(wh, spark.createDataFrame([], SCHEMAS["file_ledger"]))
    P.ingest(wh, _lines(spark, *((f, no, None, True) for f in files for no in range(2))), T1)
    steps, put = [], P.replace_by_file

    def noted(wh, table, batch):
        steps.append(sorted({r.oss_key for r in batch.collect()}))
        put(wh, table, batch)

    monkeypatch.setattr(P, "replace_by_file", noted)
    monkeypatch.setattr(P, "EVENTS_AT_ONCE", 4, raising=False)
    assert P.build_detail(wh, *dims, T1) == [D(2024, 10, 26)]
    assert steps == [files[:2], files[2:4], files[4:]]
    rows = sorted((r.oss_key, r.dt) for r in wh.table(P.DETAIL).collect())
    assert rows == [(f, D(2024, 10, 26)) for f in files]  # the second line of each file is a copy
    assert {r.analyze_state for r in wh.table(P.LEDGER).collect()} == {1}


def test_a_covered_day_without_rows_is_emptied_and_noted(spark, wh):
    days = [D(2024, 11, n) for n in (1, 2, 3)]
    rows = spark.createDataFrame([(d, 1) for d in days], "dt date, fee int")
    wh.replace_changed("spend", rows, dt.datetime(2024, 11, 4))
    wh.replace_changed("spend", rows.where("dt = '2024-11-01'"), dt.datetime(2024, 11, 5), covered=days[:2])
    assert sorted(r.dt for r in wh.table("spend").collect()) == [days[0], days[2]]
    assert [(r.source, r.dt) for r in wh.table("emptied_days").collect()] == [("spend", days[1])]


def test_a_stop_while_a_table_is_rewritten_keeps_its_rows(spark, wh):
    wh.overwrite("ledger", spark.range(3))
    broken = spark.range(3).selectExpr("if(id = 2, raise_error('stopped'), id) id")
    with pytest.raises(Exception, match="stopped"):
        wh.overwrite("ledger", broken)
    assert wh.table("ledger").count() == 3
    wh.overwrite("ledger", wh.table("ledger").where("id > 0"))
    assert sorted(r.id for r in wh.table("ledger").collect()) == [1, 2]


def test_a_merge_rewrites_only_the_buckets_of_changed_ids(spark):
    wh = Warehouse(spark, new_work_dir(spark, "buckets"))

    def merge(day, run, *devices):
        rows = spark.createDataFrame([(d, dt.date(2024, 12, day)) for d in devices], "prop_device_id string, dt date")
        P._merge_first(wh, P.DEVICE_FIRST, rows, "prop_device_id", dt.datetime(2025, 1, run))
        table = wh.table(P.DEVICE_FIRST)
        files = {r[0] for r in table.select(F.input_file_name()).distinct().collect()}
        return files, {r.prop_device_id: (r.first_active_date.day, r.update_time.day) for r in table.collect()}

    ids = [f"d{i}" for i in range(200)]
    files, stored = merge(5, 1, *ids)
    assert stored == dict.fromkeys(ids, (5, 1)) and len(files) > 10
    assert merge(6, 2, *ids) == (files, stored)
    moved, now = merge(4, 3, "d7", "new")
    assert now == stored | {"d7": (4, 3), "new": (4, 3)}
    assert 1 <= len(files - moved) <= 2
