"""Refresh operators, stored-table writes and the replay, purge and streaming jobs."""

import datetime as dt
import os
import tempfile


from dayloom.operators import refresh as RF
from dayloom.plans import queries as Q
from dayloom.plans.warehouse import Warehouse

D = dt.date


def _wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-test-"))


def test_changed_dates_uses_least_target_stamp(spark):
    src = spark.createDataFrame(
        [(D(2024, 11, 1), dt.datetime(2024, 11, 10)), (D(2024, 11, 2), dt.datetime(2024, 11, 25)),
         (D(2024, 11, 2), dt.datetime(2024, 11, 26)), (None, dt.datetime(2024, 12, 5)),
         (D(2025, 2, 1), dt.datetime(2024, 12, 5))],
        "dt date, update_time timestamp_ntz")
    t1 = spark.createDataFrame([(dt.datetime(2024, 12, 1),)], "update_time timestamp_ntz")
    t2 = spark.createDataFrame([(dt.datetime(2024, 11, 20),)], "update_time timestamp_ntz")
    got = sorted(r.dt for r in RF.changed_dates(src, [t1, t2], D(2025, 1, 3)).collect())
    assert got == [D(2024, 11, 2)]
    # an empty target counts as 1970: every dated row up to the cap has changed
    empty = t1.limit(0)
    got = sorted(r.dt for r in RF.changed_dates(src, [t1, empty], D(2025, 1, 3)).collect())
    assert got == [D(2024, 11, 1), D(2024, 11, 2)]


def test_report_refresh_dates_brute_force(spark):
    as_of = D(2025, 1, 3)
    dev_days = spark.createDataFrame([(D(2025, 1, 2),), (D(2024, 12, 20),)], "dt date")
    dev_changed = spark.createDataFrame([(D(2024, 12, 20),), (D(2025, 1, 5),)], "dt date")
    usr_changed = spark.createDataFrame([(D(2024, 12, 10),)], "dt date")
    got = sorted(r.dt for r in RF.report_refresh_dates(dev_days, dev_changed, usr_changed, as_of).collect())
    want = {D(2025, 1, 2)}
    for d in (D(2024, 12, 20), D(2025, 1, 5)):
        want |= {d, d - dt.timedelta(days=1), d - dt.timedelta(days=7), d - dt.timedelta(days=30)}
    want |= {D(2024, 12, 9), D(2024, 12, 3)}
    want |= {as_of - dt.timedelta(days=n + 1) for n in (1, 7, 30)}
    assert got == sorted(d for d in want if d <= as_of)


def test_ledger_register_and_mark(spark):
    ledger = spark.createDataFrame(
        [("a/2024-11-01/x.log", 1, 0, 0, 0), ("a/2024-11-01/y.log", 1, 1, 1, 0), ("a/2024-11-01/z.txt", 1, 0, 0, 1)],
        "oss_key string, record_state int, analyze_state int, device_info_analyze_state int, first_pay_state int")
    # keys compare exactly: the padded and upper-case variants are new files
    arrived = spark.createDataFrame([("a/2024-11-01/x.log",), ("a/2024-11-01/X.log",), (" a/2024-11-01/x.log",),
                                     (None,), ("a/2024-11-01/z.txt",)], "oss_key string")
    reg = RF.register_files(ledger, arrived)
    rows = {r.oss_key: tuple(r)[1:] for r in reg.collect()}
    assert len(rows) == 5 and reg.count() == 5
    assert rows["a/2024-11-01/X.log"] == (1, 0, 0, 0)
    marked = {r.oss_key: tuple(r)[1:] for r in RF.mark_analysed(reg, arrived).collect()}
    assert marked["a/2024-11-01/x.log"] == (1, 1, 0, 0)
    assert marked["a/2024-11-01/z.txt"] == (1, 0, 0, 1)  # not a log file: stays pending
    assert marked["a/2024-11-01/y.log"] == (1, 1, 1, 0)


def test_purge_rows_by_date_and_key(spark):
    rows = spark.createDataFrame(
        [("archived/2024-11-03/a.log", 1), ("archived/2024-11-03/a.log", 1), ("archived/2024-11-04/b-retry.log", 2),
         ("archived/2024-11-04/c.log", 3), ("weird", 4), (None, 5)], "oss_key string, line_no int")
    keys = spark.createDataFrame([("archived/2024-11-04/b-retry.log",)], "oss_key string")
    got = sorted(r.line_no for r in RF.purge_rows(rows, D(2024, 11, 3), keys).collect())
    assert got == [3, 4, 5]


def test_replace_partitions_empties_listed_days(spark):
    wh = _wh(spark)
    first = spark.createDataFrame([(1, D(2024, 11, 1)), (2, D(2024, 11, 2)), (3, D(2024, 11, 3))], "v int, dt date")
    wh.replace_partitions("t", first, None)
    again = spark.createDataFrame([(20, D(2024, 11, 2))], "v int, dt date")
    wh.replace_partitions("t", again, [D(2024, 11, 2), D(2024, 11, 3)])
    assert sorted((r.v, r.dt) for r in wh.table("t").collect()) == [(1, D(2024, 11, 1)), (20, D(2024, 11, 2))]


def test_replay_equals_one_shot_build(spark, small):
    cols = ["hash_id", "raw_event_id", "oss_key", "event_name", "product_code", "post_code"]
    once = Q.build_event_detail(spark, small).select(*cols)
    replayed = Q.replay_file_date(spark, small)
    assert replayed.count() == once.count()
    assert replayed.exceptAll(once).count() == 0 and once.exceptAll(replayed).count() == 0


def test_odd_tables_run_through_replay(spark, odd):
    if not os.path.isdir(odd):
        return
    cols = ["hash_id", "raw_event_id", "oss_key", "event_name", "product_code", "post_code"]
    once = Q.build_event_detail(spark, odd).select(*cols)
    replayed = Q.replay_file_date(spark, odd)
    assert replayed.exceptAll(once).count() == 0 and once.exceptAll(replayed).count() == 0


def test_replace_by_file_keeps_other_files_rows(spark):
    from dayloom.plans import pipeline as P
    wh = _wh(spark)
    schema = "oss_key string, v int, dt date"
    first = spark.createDataFrame([("f1", 1, D(2024, 11, 1)), ("f1", 2, None), ("f2", 3, D(2024, 11, 1)),
                                   ("f2", 4, None)], schema)
    P.replace_by_file(wh, "t", first)
    # f1 is rebuilt: its rows are replaced, f2's rows (dated and undated) stay
    again = spark.createDataFrame([("f1", 10, D(2024, 11, 1)), ("f1", 20, None)], schema)
    P.replace_by_file(wh, "t", again)
    got = sorted((r.oss_key, r.v) for r in wh.table("t").collect())
    assert got == [("f1", 10), ("f1", 20), ("f2", 3), ("f2", 4)]


def test_replace_by_file_rewrites_only_days_that_hold_the_files(spark):
    from dayloom.plans import pipeline as P
    wh = _wh(spark)
    schema = "oss_key string, v int, dt date"
    P.replace_by_file(wh, "t", spark.createDataFrame([("f1", 1, D(2024, 11, 1)), ("f2", 2, D(2024, 11, 2)), ("f1", 3, None)], schema))
    stored = {day: {f for f in wh.table("t").inputFiles() if f"dt={day}" in f} for day in ("2024-11-01", "2024-11-02", "__HIVE")}
    P.replace_by_file(wh, "t", spark.createDataFrame([("f2", 4, D(2024, 11, 1)), ("f2", 5, D(2024, 11, 2)), ("f2", 6, None)], schema))
    left = set(wh.table("t").inputFiles())
    assert all(stored.values()) and [files <= left for files in stored.values()] == [True, False, True]
    assert sorted((r.oss_key, r.v) for r in wh.table("t").collect()) == [("f1", 1), ("f1", 3), ("f2", 4), ("f2", 5), ("f2", 6)]


def test_purge_files_removes_dated_and_undated_rows(spark):
    from dayloom.plans import pipeline as P
    wh = _wh(spark)
    keys = ["a/2024-11-03/x.log", "a/2024-11-04/y.log"]
    raw = spark.createDataFrame([(k, i, D(2024, 11, 3 + i)) for i, k in enumerate(keys)],
                                "oss_key string, line_no int, oss_key_date date")
    wh.append(P.RAW, raw, ["oss_key_date"])
    detail = spark.createDataFrame([(keys[0], 1, D(2024, 11, 3)), (keys[0], 2, None), (keys[1], 3, D(2024, 11, 3)),
                                    (keys[1], 4, None)], "oss_key string, v int, dt date")
    wh.append(P.DETAIL, detail, ["dt"])
    ledger = spark.createDataFrame([(k, 1, 1, 0, 0) for k in keys],
                                   "oss_key string, record_state int, analyze_state int, "
                                   "device_info_analyze_state int, first_pay_state int")
    P.seed_ledger(wh, ledger)
    P.purge_files(wh, file_date=D(2024, 11, 3))
    assert sorted(r.oss_key for r in wh.table(P.RAW).collect()) == [keys[1]]
    assert sorted(r.v for r in wh.table(P.DETAIL).collect()) == [3, 4]
    states = {r.oss_key: r.analyze_state for r in wh.table(P.LEDGER).collect()}
    assert states == {keys[0]: 0, keys[1]: 1}
