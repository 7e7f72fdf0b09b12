"""The steps from raw events to detail rows, on small rows worked out by hand."""

import datetime as dt
import re

from pyspark.sql import functions as F
from dayloom.operators import detail as D
from dayloom.sources.event_logs import RAW_COLUMNS

AT = dt.datetime(2024, 12, 1, 12)


def raw_events(spark, *rows):
    """Raw rows from dicts; columns not given are NULL, but for those that every row has."""
    kinds = {"line_no": "int", "oss_create_at": "bigint", "logAt_timestamp": "timestamp_ntz", "logAt_day": "date", "oss_key_date": "date",
             "args_session_duration": "decimal(38,9)"}
    usual = {"oss_key": "archived/2024-12-01/a-00.log", "logAt_timestamp": AT, "prop_version_type": "ai_fashion", "event_name": "V_Home_Feeds"}
    full = [usual | {"line_no": i} | r for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in full], ", ".join(f"`{c}` {kinds.get(c, 'string')}" for c in RAW_COLUMNS))


def lines(df):
    return sorted(r.line_no for r in df.collect())


def test_filters_keep_rows_without_ids(spark):
    users = spark.createDataFrame([("1", " Bot@QA.lumen.test "), ("2", "ann@example.com"), (None, "x@qa.lumen.test"), ("3", None), ("4", "x@notqa.lumen.test"), ("", "y@qa.lumen.test")],
                                  "user_id string, email string")
    raw = raw_events(spark, *({"prop_user_id": u} for u in ("1", "2", None, "", "3", "4", "unknown")))
    assert lines(D.exclude_test_users(raw, users)) == [1, 2, 3, 4, 5, 6]
    ledger = spark.createDataFrame([("a.log", 0), ("b.log", 1), ("c.tmp", 0)], "oss_key string, analyze_state int")
    assert lines(D.pending_file_events(raw_events(spark, *({"oss_key": k} for k in ("a.log", "b.log", "c.tmp", "new.log"))), ledger)) == [0]
    assert lines(D.product_line(raw_events(spark, {}, {"prop_version_type": "ai_beauty"}, {"prop_version_type": None}))) == [0]


def test_a_host_under_two_tenants_gives_two_rows(spark):
    domains = spark.createDataFrame([("shop.example", "t1", 0), ("shop.example", "t1", 0), ("shop.example", "t2", 0), ("old.example", "t3", 1), ("", "t4", 0), (None, "t5", 0)],
                                    "domain string, tenant_code string, deleted int")
    raw = raw_events(spark, *({"prop_url": u} for u in ("https://SHOP.example:8/x", "https://old.example/", "no host", None)))
    got = sorted(((r.line_no, r.tenant_code) for r in D.attach_tenant(raw, domains).collect()), key=str)
    assert got == [(0, "t1"), (0, "t2"), (1, None), (2, None), (3, None)]


def test_fingerprint_ignores_the_place_in_the_file(spark):
    raw = raw_events(spark, {"logAt": "1"}, {"logAt": "1.0"}, {"country": "CA"}, {"session_id": "CA"}, {"country": ""})
    ids = [r.raw_event_id for r in D.event_fingerprint(raw).orderBy("line_no").collect()]
    assert ids[0] == ids[1] and len(set(ids)) == 4


def test_placeholder_texts_become_null(spark):
    raw = D.normalize_values(raw_events(spark, {"prop_timezone": "NaN", "prop_app_version": "nan", "args_href": "NaN"}, {"prop_timezone": "", "prop_app_version": "3.1.0", "args_href": "/Nan"}))
    assert [(r.prop_timezone, r.prop_app_version, r.args_href) for r in raw.orderBy("line_no").collect()] == [(None, None, None), ("", "3.1.0", "/Nan")]


def test_items_and_salvaged_rows(spark):
    parsed = D.parse_item_lists(D.decode_referral_codes(D.event_fingerprint(raw_events(
        spark, {"args_spu": '["p1","p2","p1"]', "args_post": '"q"'}, {}, {"args_spu": '["broken'}, {"event_name": None, "args_spu": '["p1"]'}))))
    exploded = D.explode_event_items(parsed)
    assert sorted(((r.line_no, r.idx, r.event_name, r.product_code, r.post_code) for r in exploded.collect()), key=str) == [
        (0, 0, "v_home_feeds", "p1", None), (0, 1, "v_home_feeds", "p2", None), (0, 2, "v_home_feeds", None, "q"), (1, 0, "v_home_feeds", None, None)]
    salvaged = D.salvage_bad_events(parsed)
    assert sorted(((r.line_no, r.event_name, r.product_code, r.post_code) for r in salvaged.collect()), key=str) == [
        (2, "V_Home_Feeds", None, None), (3, None, None, None)]
    assert exploded.union(salvaged.select(exploded.columns)).select("hash_id").distinct().count() == 6


def test_repeated_lines_give_one_detail_row_but_bad_ones_stay(spark):
    users = spark.createDataFrame([], "user_id string, email string")
    domains = spark.createDataFrame([], "domain string, tenant_code string, deleted int")
    raw = raw_events(spark, {"args_spu": '["p"]'}, {"args_spu": '["p"]'}, {"args_spu": '["broken'}, {"args_spu": '["broken'}, {"args_spu": '["p"]', "session_id": "s"})
    rows = D.build_event_detail(raw, users, domains)
    assert rows.columns == list(D.DETAIL_COLUMNS)
    assert sorted(((r.event_name, r.product_code, r.session_id) for r in rows.collect()), key=str) == [
        ("V_Home_Feeds", None, None), ("V_Home_Feeds", None, None), ("v_home_feeds", "p", "s"), ("v_home_feeds", "p", None)]
    assert rows.select("hash_id").distinct().count() == 4
    assert D.deduped_items(raw, users, domains).agg(F.sum("dropped_rows")).first()[0] == 1


def test_dedupe_sorts_rows_only_after_dealing_them(spark):
    rows = spark.createDataFrame([("h", "a", "x", False), ("h", "b", None, False), ("s", "c", "y", True), ("s", "c", "y", True)],
                                 "hash_id string, raw_event_id string, event_name string, salvaged boolean")
    deduped = D.dedupe_detail_rows(rows)
    plan = deduped._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan
    got = deduped.collect()
    assert sorted((r.raw_event_id, r.event_name, r.dropped_rows) for r in got if not r.salvaged) == [("b", None, 1)]
    assert len({r.hash_id for r in got}) == 3


def test_events_are_shuffled_before_they_are_expanded(spark):
    users = spark.createDataFrame([], "user_id string, email string")
    domains = spark.createDataFrame([], "domain string, tenant_code string, deleted int")
    rows = D.build_event_detail(raw_events(spark, {"args_spu": '["p","q","r"]'}), users, domains)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Generate posexplode", 1)
    assert "hashpartitioning(logAt_timestamp" in below and "Exchange hashpartitioning" not in above
    assert sorted(r.product_code for r in rows.collect()) == ["p", "q", "r"]


def test_columns_that_nobody_reads_are_not_shuffled(spark):
    users = spark.createDataFrame([], "user_id string, email string")
    domains = spark.createDataFrame([], "domain string, tenant_code string, deleted int")
    rows = D.build_event_detail(raw_events(spark, {"args_spu": "p"}), users, domains).select("hash_id", "product_code")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    shuffled = plan.split("Exchange hashpartitioning(logAt_timestamp", 1)[1].splitlines()[1].split("AS raw_event_id", 1)[1]
    assert set(re.findall(r", (\w+)#", shuffled)) == {*D.SHARED_BY_COPIES, "event_name", "args_spu", "args_post"}
