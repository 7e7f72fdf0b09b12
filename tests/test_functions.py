"""Column expressions on small hand-made rows, odd values included."""

import datetime as dt
import struct
import base64
from decimal import Decimal

from pyspark.sql import functions as F

from dayloom.functions.columns import clean_id, clean_sku, platform, ratio, url_host, visitor_id
from dayloom.functions.items import item_list
from dayloom.functions.referral import BASE62_DIGITS, referral_user_id
from dayloom.functions.zones import business_date, client_zone
from dayloom.sources.event_logs import ingest_event_logs
from dayloom.sources.tables import SCHEMAS


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_clean_id(spark):
    vals = ['  "123" ', '""12""', "null", "", None, " 45 ", '"  7 "']
    got = [r[0] for r in one_col(spark, vals).select(clean_id("v")).collect()]
    assert got == ["123", "12", None, None, None, "45", "7"]


def test_clean_sku(spark):
    vals = ['\\"SKU1\\"', "NULL", "Null", "  ", '"A"', "B-2"]
    got = [r[0] for r in one_col(spark, vals).select(clean_sku("v")).collect()]
    assert got == ["SKU1", None, None, None, "A", "B-2"]


def test_platform_and_visitor(spark):
    rows = [
        ("https://x.example/a", "iOS", "", "d1"),
        (None, "ios", "42", "d2"),
        ("", "Harmony", None, "d3"),
        (None, "android", "", ""),
        (None, "web", None, None),
    ]
    df = spark.createDataFrame(rows, "prop_url string, prop_os string, prop_user_id string, prop_device_id string")
    got = [tuple(r) for r in df.select(platform(), visitor_id()).collect()]
    assert got == [("h5", "d1"), ("iOS", "42"), ("Android", "d3"), ("Android", None), ("unknown", None)]


def test_url_host(spark):
    vals = ["https://Shop.Example.com:8080/p?q=1", "http://a.b/", "no-scheme", None]
    got = [r[0] for r in one_col(spark, vals).select(url_host("v")).collect()]
    assert got == ["shop.example.com", "a.b", None, None]


def test_item_list(spark):
    vals = ['["a","b","a"]', '"x"', "null", "[1, 2]", '[["a"]]', "[1,", None, "  ", "[]", "p9", '[{"k":1}]']
    got = [(list(r[0].items), r[0].bad) for r in one_col(spark, vals).select(item_list("v")).collect()]
    assert got == [
        (["a", "b"], False), (["x"], False), ([], False), (["1", "2"], False), ([], True), ([], True),
        ([], False), ([], False), ([], False), (["p9"], False), ([], True),
    ]


def _b62(n: int) -> str:
    out = ""
    while n:
        n, r = divmod(n, 62)
        out = BASE62_DIGITS[r] + out
    return out or "0"


def test_referral_round_trip(spark):
    mask = 255
    ids = [1, 12345, 987654321012, 2**40 + 7]
    codes = []
    for uid in ids:
        x = uid ^ mask
        codes.append(base64.b64encode(struct.pack(">q", x)).decode())
        codes.append(base64.urlsafe_b64encode(struct.pack(">q", x)).decode().rstrip("="))
        codes.append("6" + _b62(x))
    df = one_col(spark, codes + ["!!junk!!", "", None])
    got = [r[0] for r in df.select(referral_user_id(F.col("v"), mask)).collect()]
    want = [str(u) for u in ids for _ in range(3)] + [None, None, None]
    assert got == want


def test_ratio_half_up(spark):
    rows = [(1, 3), (2, 3), (1, 8), (5, 0), (1, 20000), (7, None)]
    df = spark.createDataFrame(rows, "n bigint, d bigint")
    got = [r[0] for r in df.select(ratio("n", "d")).collect()]
    assert got == [Decimal("0.333300000"), Decimal("0.666700000"), Decimal("0.125000000"), Decimal("0E-9"),
                   Decimal("0.000100000"), Decimal("0E-9")]


def test_business_date(spark):
    rows = [
        (dt.datetime(2024, 10, 2, 2, 0), "UTC"),
        (dt.datetime(2024, 10, 2, 2, 0), None),
        (dt.datetime(2024, 10, 2, 2, 0), ""),
        (dt.datetime(2024, 10, 2, 2, 0), "GMT+08:00"),
        (dt.datetime(2024, 10, 2, 2, 0), "Asia/Tokyo"),
        (dt.datetime(2024, 10, 2, 2, 0), "Mars/Base"),
        (dt.datetime(2024, 10, 2, 2, 0), "NaN"),
    ]
    df = spark.createDataFrame(rows, "w timestamp_ntz, z string")
    got = [r[0] for r in df.select(business_date("w", "z", "America/Toronto")).collect()]
    d1, d2 = dt.date(2024, 10, 1), dt.date(2024, 10, 2)
    assert got == [d1, d1, d1, d1, d1, None, None]
    assert d2 not in got


def test_client_zone_names_its_column_once_for_each_test(spark):
    assert str(client_zone("zone_of_client")).count("zone_of_client") < 12


def test_log_arguments_are_searched_once(spark):
    fields = "spark.sql.debug.maxToStringFields"
    old = spark.conf.get(fields)
    spark.conf.set(fields, "1000")
    try:
        plan = ingest_event_logs(spark.createDataFrame([], SCHEMAS["app_log"]))._jdf.queryExecution().analyzed().toString()
    finally:
        spark.conf.set(fields, old)
    assert plan.count("try_variant_get(") == 2  # args and ext
