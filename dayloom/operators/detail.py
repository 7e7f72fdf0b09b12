"""Detail-layer operators: raw events -> one row per event item.

The chain (see build_event_detail) is narrow except for three small joins
(ledger, test users and tenant domains) and one shuffle of the events for the hash_id dedupe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import params
from ..functions.columns import non_empty, present, url_host
from ..functions.items import with_item_list
from ..functions.referral import referral_user_id
from ..sources.event_logs import RAW_COLUMNS

# Raw columns that do not take part in the event fingerprint.
NOT_FINGERPRINTED = ("line_no", "logAt", "logAt_day", "oss_key_date")

# Columns of the detail table, in order.
DETAIL_COLUMNS = (
    "hash_id", "raw_event_id", "oss_key", "oss_create_at", "logAt_timestamp", "event_name", "session_id",
    "country", "prop_device_id", "prop_user_id", "prop_os", "prop_url", "prop_timezone", "prop_app_version",
    "prop_share_code", "prop_version_type", "args_page_key", "args_href", "args_module", "args_spu",
    "args_post", "args_star", "args_magazine", "args_brand", "args_blogger", "args_sku",
    "args_session_duration", "product_code", "post_code", "tenant_code", "invite_user_id",
)

# Columns whose values all rows with one hash_id share, the one that tells most rows apart first.
SHARED_BY_COPIES = ("logAt_timestamp", "session_id", "prop_user_id", "oss_key")

# Text values that stand for a missing value in some client fields.
NAN_TEXTS = ("NaN", "nan")


def pending_file_events(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Raw rows of files the ledger marks not analysed (analyze_state 0, key containing '.log')."""
    pending = ledger.filter((F.col("analyze_state") == 0) & F.col("oss_key").contains(".log")).select("oss_key")
    return raw.join(pending.distinct(), "oss_key", "left_semi")


def product_line(raw: DataFrame, version: str = params.PRODUCT_LINE) -> DataFrame:
    return raw.filter(F.col("prop_version_type") == version)


def test_user_ids(users: DataFrame, domains=params.TEST_EMAIL_DOMAINS) -> DataFrame:
    """Distinct non-NULL ids of users whose trimmed, lower-cased e-mail ends with a deny-listed domain."""
    email = F.lower(F.trim(F.col("email")))
    cond = F.lit(False)
    for d in domains:
        cond = cond | email.endswith("@" + d.lower())
    return users.filter(cond & F.col("user_id").isNotNull()).select(F.col("user_id").alias("_test_uid")).distinct()


def exclude_test_users(raw: DataFrame, users: DataFrame, domains=params.TEST_EMAIL_DOMAINS) -> DataFrame:
    """Drop rows of test accounts; rows without a user id always stay.

    An anti-join (not NOT IN), so a NULL id among the test users cannot drop
    every logged-in row, and the plan stays a hash join.
    """
    ids = test_user_ids(users, domains)
    return raw.join(ids, present(F.col("prop_user_id")) & (F.col("prop_user_id") == F.col("_test_uid")), "left_anti")


def tenant_pairs(domains: DataFrame) -> DataFrame:
    return (
        domains.filter((F.col("deleted") == 0) & present(F.col("domain")))
        .select(F.col("domain").alias("_domain"), "tenant_code")
        .distinct()
    )


def attach_tenant(raw: DataFrame, domains: DataFrame) -> DataFrame:
    """Left join from the URL host to (domain, tenant) pairs; k matching pairs give k rows."""
    pairs = tenant_pairs(domains)
    return (
        raw.withColumn("_host", url_host(F.col("prop_url")))
        .join(pairs, F.col("_host") == F.col("_domain"), "left")
        .drop("_host", "_domain")
    )


def normalize_values(raw: DataFrame) -> DataFrame:
    """NaN placeholder text -> NULL in time zone, app version and href (durations are typed at ingest)."""
    out = raw
    for c in ("prop_timezone", "prop_app_version", "args_href"):
        out = out.withColumn(c, F.when(~F.col(c).isin(*NAN_TEXTS) | F.col(c).isNull(), F.col(c)))
    return out


def fingerprint_columns(df: DataFrame) -> list[str]:
    """Raw event columns and the tenant, less NOT_FINGERPRINTED; columns a stored table adds never count."""
    known = set(RAW_COLUMNS) | {"tenant_code"}
    return sorted(c for c in df.columns if c in known and c not in NOT_FINGERPRINTED)


def event_fingerprint(df: DataFrame) -> DataFrame:
    """raw_event_id: MD5 of the key-sorted JSON of every fingerprinted column, NULLs written as null."""
    cols = fingerprint_columns(df)
    doc = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return df.withColumn("raw_event_id", F.md5(doc))


def decode_referral_codes(df: DataFrame, mask: int = params.REFERRAL_MASK) -> DataFrame:
    return df.withColumn("invite_user_id", referral_user_id(F.col("prop_share_code"), mask))


def parse_item_lists(df: DataFrame) -> DataFrame:
    """spu_list, post_list (ordered, repeat-free) and bad (either list malformed; lists then empty)."""
    df = with_item_list(with_item_list(df, "args_spu", "_spu"), "args_post", "_post")
    bad = F.col("_spu.bad") | F.col("_post.bad")
    empty = F.array().cast("array<string>")
    return (
        df.withColumn("bad", bad)
        .withColumn("spu_list", F.when(F.col("bad"), empty).otherwise(F.col("_spu.items")))
        .withColumn("post_list", F.when(F.col("bad"), empty).otherwise(F.col("_post.items")))
        .drop("_spu", "_post")
    )


def row_fingerprint(*parts: Column) -> Column:
    """MD5 of a JSON array of the parts as text (NULL elements kept)."""
    return F.md5(F.to_json(F.array(*[p.cast("string") for p in parts])))


def _row_hash(product: Column, post: Column, name: Column, position: Column) -> Column:
    return row_fingerprint(
        F.col("oss_key"), F.col("prop_user_id"), F.col("session_id"), F.col("logAt_timestamp"),
        product, post, name, position,
    )


def explode_event_items(parsed: DataFrame) -> DataFrame:
    """m products then n posts give m+n rows (one row with both NULL when m+n = 0)."""
    good = parsed.filter(~F.col("bad") & F.col("event_name").isNotNull())
    items = F.concat(
        F.transform("spu_list", lambda x: F.struct(x.alias("p"), F.lit(None).cast("string").alias("q"))),
        F.transform("post_list", lambda x: F.struct(F.lit(None).cast("string").alias("p"), x.alias("q"))),
    )
    exploded = good.select("*", F.posexplode_outer(items).alias("_pos", "_item"))
    idx = F.coalesce(F.col("_pos"), F.lit(0))
    return (
        exploded.withColumn("idx", idx)
        .withColumn("product_code", F.col("_item.p"))
        .withColumn("post_code", F.col("_item.q"))
        .withColumn("hash_id", _row_hash(F.col("product_code"), F.col("post_code"), F.col("event_name"), idx))
        .withColumn("event_name", F.lower(F.col("event_name")))
        .drop("_pos", "_item")
    )


def salvage_bad_events(parsed: DataFrame) -> DataFrame:
    """Malformed lists or a NULL name: one row, no items, no inviter, name case kept.

    The hash takes raw_event_id and an occurrence number among equal
    raw_event_id rows in place of idx, so repeated bad lines stay apart.
    """
    bad = parsed.filter(F.col("bad") | F.col("event_name").isNull())
    occ = F.row_number().over(Window.partitionBy("raw_event_id").orderBy("oss_key", "line_no")) - 1
    nul = F.lit(None).cast("string")
    return (
        bad.withColumn("_occ", occ)
        .withColumn("idx", F.lit(0))
        .withColumn("product_code", nul)
        .withColumn("post_code", nul)
        .withColumn("invite_user_id", nul)
        .withColumn("hash_id", _row_hash(nul, nul, F.col("event_name"), F.concat_ws(":", "raw_event_id", "_occ")))
        .drop("_occ")
    )


def event_items(parsed: DataFrame) -> DataFrame:
    """Rows of explode_event_items and salvage_bad_events together, in one pass over the events.

    Salvaged events with equal raw_event_id still share a hash_id here; `salvaged` marks them.
    """
    salvaged = F.col("bad") | F.col("event_name").isNull()
    nul = F.lit(None).cast("string")
    items = F.concat(
        F.transform("spu_list", lambda x: F.struct(x.alias("p"), nul.alias("q"))),
        F.transform("post_list", lambda x: F.struct(nul.alias("p"), x.alias("q"))),
    )
    rows = parsed.withColumn("salvaged", salvaged).select("*", F.posexplode_outer(F.when(~F.col("salvaged"), items)).alias("_pos", "_item"))
    product, post = F.col("_item.p"), F.col("_item.q")
    place = F.when(F.col("salvaged"), F.col("raw_event_id")).otherwise(F.coalesce("_pos", F.lit(0)).cast("string"))
    return (
        rows.withColumn("product_code", product).withColumn("post_code", post)
        .withColumn("hash_id", _row_hash(product, post, F.col("event_name"), place))
        .withColumn("event_name", F.when(F.col("salvaged"), F.col("event_name")).otherwise(F.lower("event_name")))
        .withColumn("invite_user_id", F.when(~F.col("salvaged"), F.col("invite_user_id")))
    )


def dedupe_detail_rows(rows: DataFrame) -> DataFrame:
    """One row per hash_id, that with the greatest raw_event_id, and dropped_rows: how many went.

    Salvaged rows all stay, each with a hash_id of its own. Rows that share both fingerprints are equal, so
    no other column takes part, and those that nobody reads are never shuffled. The rows are sorted once, by
    time first, which is quick to compare and puts the items of an event side by side. Rows that were dealt by
    SHARED_BY_COPIES stay where they are.
    """
    others = [c for c in rows.columns if c not in ("hash_id", "raw_event_id")]
    same = Window.partitionBy(*(c for c in SHARED_BY_COPIES if c in rows.columns), "hash_id")
    best_first = same.orderBy(F.desc("raw_event_id"))
    numbered = rows.select("*", F.row_number().over(best_first).alias("_copy"), F.count("*").over(same).alias("_rows"))
    return numbered.where("salvaged OR _copy = 1").select(
        F.when(F.col("salvaged"), F.md5(F.concat_ws(":", "hash_id", "_copy"))).otherwise(F.col("hash_id")).alias("hash_id"),
        "raw_event_id", *others, F.when(F.col("salvaged"), 0).otherwise(F.col("_rows") - 1).alias("dropped_rows"),
    )


def deduped_items(raw: DataFrame, users: DataFrame, domains: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """The detail rows with dropped_rows; the log is read once.

    Events are dealt to tasks before they are expanded, so that each is shuffled once, however many items it has.
    What follows from their other columns is worked out afterwards, and fingerprints travel as bytes.
    """
    df = raw if ledger is None else pending_file_events(raw, ledger)
    df = attach_tenant(exclude_test_users(product_line(df), users), domains)
    df = event_fingerprint(normalize_values(df)).withColumn("raw_event_id", F.unhex("raw_event_id"))
    events = df.select(*(c for c in DETAIL_COLUMNS if c in df.columns)).repartition(*SHARED_BY_COPIES)
    events = decode_referral_codes(events.withColumn("raw_event_id", F.lower(F.hex("raw_event_id"))))
    return dedupe_detail_rows(event_items(parse_item_lists(events)).select(*DETAIL_COLUMNS, "salvaged"))


def build_event_detail(raw: DataFrame, users: DataFrame, domains: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """The detail event table; with ledger=None every file counts as pending."""
    return deduped_items(raw, users, domains, ledger).select(*DETAIL_COLUMNS)
