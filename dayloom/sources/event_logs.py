"""Raw client log lines -> typed raw event rows, rejected lines and file lineage.

A log line carries a `properties` record, JSON text `args` and `ext`, and a
client time `logAt` in epoch milliseconds. Ingest keeps every acceptable line
(repeats included), flattens the chosen keys into columns and sends the rest
to a reject table with the first failing test as its reason. Everything is one
narrow projection, so ingest never shuffles.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import params
from ..functions.columns import epoch_millis_to_utc_wallclock

# args keys kept as plain text, and keys kept as JSON text (strings keep their quotes).
ARGS_TEXT_KEYS = ("page_key", "title", "href", "from", "module")
ARGS_JSON_KEYS = ("spu", "post", "star", "magazine", "brand", "topic", "sku", "blogger", "progress")
EXT_JSON_KEYS = ("productCode", "recommend")
PROPERTY_FIELDS = (
    "device_id", "user_id", "os", "url", "params", "app_type", "ua",
    "share_code", "version_type", "timezone", "app_version",
)
SHARE_CODE_MAX = 32

# Output columns of the raw event table, in order.
RAW_COLUMNS = (
    ["oss_key", "line_no", "logAt", "logAt_timestamp", "logAt_day", "oss_key_date", "oss_create_at",
     "event_name", "session_id", "country"]
    + [f"prop_{f}" for f in PROPERTY_FIELDS]
    + ["args", "ext"]
    + [f"args_{k}" for k in ARGS_TEXT_KEYS]
    + [f"args_{k}" for k in ARGS_JSON_KEYS]
    + [f"ext_{k}" for k in EXT_JSON_KEYS]
    + ["args_session_duration"]
)

REJECT_REASONS = ("line_not_object", "properties_not_object", "args_invalid", "ext_invalid", "logat_invalid")


def _millis(ts: _dt.datetime) -> int:
    return int(ts.replace(tzinfo=_dt.timezone.utc).timestamp() * 1000)


def _json_object(text: Column) -> Column:
    """Parsed variant of JSON text when it is an object; NULL otherwise (bad JSON, null, arrays, scalars)."""
    return F.when(F.ltrim(text, F.lit(" \t\r\n")).startswith("{"), F.try_parse_json(text))


def _fields(v: Column, text: tuple[str, ...], json: tuple[str, ...]) -> Column:
    """The chosen keys of a parsed object as one struct, so that the object is searched once for all of them."""
    kinds = [f"`{k}` string" for k in text] + [f"`{k}` variant" for k in json]
    return F.try_variant_get(v, "$", f"struct<{', '.join(kinds)}>")


def _json_text(fields: str, key: str) -> Column:
    """The key's value as compact JSON text; the text null when missing."""
    return F.coalesce(F.to_json(F.col(f"{fields}.{key}")), F.lit("null"))


def duration_decimal(text: Column) -> Column:
    """A number (or digit text) rounded half-up to 9 decimals; NULL when blank, invalid or non-finite."""
    return F.trim(text).try_cast("decimal(38,9)")


# Reference SQL of file_lineage over an `app_log` view (used by tests).
FILE_LINEAGE_SQL = """
WITH seg AS (
  SELECT oss_key, line_no, oss_create_at,
         CASE WHEN len(string_split(oss_key, '/')) >= 2 THEN string_split(oss_key, '/')[2] END AS s
  FROM app_log
)
SELECT oss_key, line_no, s AS logAt_day,
       COALESCE(CASE WHEN regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(s AS DATE) END,
                DATE '2024-11-01') AS oss_key_date,
       COALESCE(oss_create_at, 0) AS oss_create_at
FROM seg
"""


def file_lineage(lines: DataFrame, default_date: _dt.date = params.DEFAULT_FILE_DATE) -> DataFrame:
    """Add logAt_day (second path segment, verbatim), oss_key_date and oss_create_at (0 when NULL)."""
    seg = F.get(F.split(F.col("oss_key"), "/"), 1)
    parsed = F.when(seg.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(seg, "yyyy-MM-dd"))
    return (
        lines.withColumn("logAt_day", seg)
        .withColumn("oss_key_date", F.coalesce(parsed, F.lit(default_date)))
        .withColumn("oss_create_at", F.coalesce(F.col("oss_create_at"), F.lit(0).cast("bigint")))
    )


def _checked(lines: DataFrame) -> DataFrame:
    """Parse args/ext once and attach the reject reason (NULL for accepted lines)."""
    logat = F.col("logAt")
    logat_ok = logat.isNull() | (logat.rlike(r"^[0-9]+(\.0)?$") & F.regexp_replace(logat, r"\.0$", "").try_cast("bigint").isNotNull())
    df = lines.withColumn("_args_v", _json_object(F.col("args"))).withColumn("_ext_v", _json_object(F.col("ext")))
    not_object = F.col("not_object") if "not_object" in lines.columns else F.lit(False)
    reason = (
        F.when(not_object, F.lit("line_not_object"))
        .when(F.col("properties").isNull(), F.lit("properties_not_object"))
        .when(F.col("args").isNotNull() & F.col("_args_v").isNull(), F.lit("args_invalid"))
        .when(F.col("ext").isNotNull() & F.col("_ext_v").isNull(), F.lit("ext_invalid"))
        .when(~logat_ok, F.lit("logat_invalid"))
    )
    return df.withColumn("_reason", reason)


def event_rejects(lines: DataFrame) -> DataFrame:
    """Lines refused at ingest, with the first failing test as reason and the user they name."""
    return _checked(lines).filter(F.col("_reason").isNotNull()).select(
        "oss_key", "line_no", F.col("_reason").alias("reason"), F.col("properties.user_id").alias("prop_user_id")
    )


def flatten_events(lines: DataFrame, run_ts: _dt.datetime = params.RUN_TS) -> DataFrame:
    """Accepted lines as the typed raw event table (columns RAW_COLUMNS)."""
    df = _checked(lines).filter(F.col("_reason").isNull())
    df = file_lineage(df)
    df = df.withColumn("_args", _fields(F.col("_args_v"), (*ARGS_TEXT_KEYS, "session_duration"), ARGS_JSON_KEYS))
    df = df.withColumn("_ext", _fields(F.col("_ext_v"), (), EXT_JSON_KEYS))
    logat = F.coalesce(
        F.regexp_replace(F.col("logAt"), r"\.0$", "").try_cast("bigint"), F.lit(_millis(run_ts)).cast("bigint")
    )
    cols = {
        "oss_key": F.col("oss_key"),
        "line_no": F.col("line_no"),
        "logAt": logat,
        "logAt_timestamp": epoch_millis_to_utc_wallclock(logat),
        "logAt_day": F.col("logAt_day"),
        "oss_key_date": F.col("oss_key_date"),
        "oss_create_at": F.col("oss_create_at"),
        "event_name": F.col("event_name"),
        "session_id": F.col("session_id"),
        "country": F.col("country"),
    }
    for f in PROPERTY_FIELDS:
        c = F.col(f"properties.{f}")
        cols[f"prop_{f}"] = F.substring(c, 1, SHARE_CODE_MAX) if f == "share_code" else c
    cols["args"] = F.col("args")
    cols["ext"] = F.col("ext")
    for k in ARGS_TEXT_KEYS:
        cols[f"args_{k}"] = F.col(f"_args.{k}")
    for k in ARGS_JSON_KEYS:
        cols[f"args_{k}"] = _json_text("_args", k)
    for k in EXT_JSON_KEYS:
        cols[f"ext_{k}"] = _json_text("_ext", k)
    cols["args_session_duration"] = duration_decimal(F.col("_args.session_duration"))
    return df.select(*[c.alias(n) for n, c in cols.items()])


def ingest_event_logs(lines: DataFrame, run_ts: _dt.datetime = params.RUN_TS) -> DataFrame:
    """The raw event table built from log lines (see flatten_events)."""
    return flatten_events(lines, run_ts)
