"""Named queries over one input folder: each takes (spark, root) and returns a DataFrame.

`root` is a folder holding one Parquet dataset per input table. The queries
return results only; jobs that also write tables live in `plans.pipeline`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import params
from ..functions.columns import present
from ..operators import context as C
from ..operators import detail as D
from ..operators.audience import similar_posts as posts_alike
from ..operators.people import stitch_people as stitch
from ..session import shared_dir
from ..sources import event_logs as E
from ..sources import feeds as FD
from . import downloads as DL
from . import reports as R
from . import summaries as S
from .base import Inputs


def _inputs(spark: SparkSession, root: str) -> Inputs:
    return Inputs(spark, root)


# ---- raw events ---------------------------------------------------------------------------------

def ingest_event_logs(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root).raw


def event_rejects(spark: SparkSession, root: str) -> DataFrame:
    return E.event_rejects(_inputs(spark, root).t.app_log).select("oss_key", "line_no", "reason")


def file_lineage(spark: SparkSession, root: str) -> DataFrame:
    lines = _inputs(spark, root).t.app_log
    return E.file_lineage(lines).select("oss_key", "line_no", "logAt_day", "oss_key_date", "oss_create_at")


def pending_file_events(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return D.pending_file_events(i.raw, i.t.file_ledger).select(
        "oss_key", "line_no", "event_name", "logAt", "prop_device_id")


def exclude_test_users(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return D.exclude_test_users(i.raw, i.t.app_users).select("oss_key", "line_no", "prop_user_id", "event_name")


def attach_tenant(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return D.attach_tenant(i.raw, i.t.tenant_domains).select("oss_key", "line_no", "prop_url", "tenant_code")


def event_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return D.event_fingerprint(D.attach_tenant(i.raw, i.t.tenant_domains)).select(
        "oss_key", "line_no", "tenant_code", "raw_event_id")


def decode_referral_codes(spark: SparkSession, root: str) -> DataFrame:
    return D.decode_referral_codes(_inputs(spark, root).raw).select(
        "oss_key", "line_no", "prop_share_code", "invite_user_id")


def parse_item_lists(spark: SparkSession, root: str) -> DataFrame:
    return D.parse_item_lists(_inputs(spark, root).raw).select("oss_key", "line_no", "spu_list", "post_list", "bad")


def explode_event_items(spark: SparkSession, root: str) -> DataFrame:
    parsed = D.parse_item_lists(_inputs(spark, root).raw)
    return D.explode_event_items(parsed).select(
        "oss_key", "line_no", "event_name", "product_code", "post_code", "idx", "hash_id")


def salvage_bad_events(spark: SparkSession, root: str) -> DataFrame:
    parsed = D.parse_item_lists(D.event_fingerprint(_inputs(spark, root).raw))
    return D.salvage_bad_events(parsed).select(
        "oss_key", "line_no", "event_name", "product_code", "post_code", "invite_user_id", "idx")


def normalize_values(spark: SparkSession, root: str) -> DataFrame:
    return D.normalize_values(_inputs(spark, root).raw).select(
        "oss_key", "line_no", "prop_timezone", "prop_app_version", "args_href", "args_session_duration")


def dedupe_detail_rows(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return D.deduped_items(i.raw, i.t.app_users, i.t.tenant_domains).select(
        "hash_id", "raw_event_id", "oss_key", "event_name", "product_code", "post_code", "tenant_code", "dropped_rows")


def build_event_detail(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows of the files the ledger still marks pending."""
    i = _inputs(spark, root)
    return D.build_event_detail(i.raw, i.t.app_users, i.t.tenant_domains, i.t.file_ledger)


# ---- row context ----------------------------------------------------------------------------------

def business_day(spark: SparkSession, root: str) -> DataFrame:
    raw = D.normalize_values(_inputs(spark, root).raw)
    return C.business_day(raw).select("oss_key", "line_no", "event_ts", "dt")


def visitor_identity(spark: SparkSession, root: str) -> DataFrame:
    return C.visitor_identity(_inputs(spark, root).raw).select("oss_key", "line_no", "visitor_id")


def classify_platform(spark: SparkSession, root: str) -> DataFrame:
    return C.classify_platform(_inputs(spark, root).raw).select("oss_key", "line_no", "platform")


def clean_ids(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_ids(_inputs(spark, root).raw).select(
        "oss_key", "line_no", "star_id", "magazine_id", "brand_id", "kol_id")


def clean_skus(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_skus(_inputs(spark, root).raw).select("oss_key", "line_no", "sku")


def resolve_channel(spark: SparkSession, root: str) -> DataFrame:
    return C.resolve_channel(_inputs(spark, root).detail).select("hash_id", "event_name", "module", "column_id")


def namespaced_item_keys(spark: SparkSession, root: str) -> DataFrame:
    return C.namespaced_item_keys(_inputs(spark, root).detail).select("hash_id", "item_key", "column_key")


def collapse_to_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per logical event: name, day and visitor of its least hash_id row, and its item count."""
    ctx = _inputs(spark, root).ctx.filter(F.col("raw_event_id").isNotNull())
    has_item = F.col("product_code").isNotNull() | F.col("post_code").isNotNull()
    return (
        ctx.groupBy("raw_event_id")
        .agg(F.min(F.struct("hash_id", "event_name", "dt", "visitor_id")).alias("_m"),
             F.count_if(has_item).alias("items"))
        .select("raw_event_id", "_m.event_name", "_m.dt", "_m.visitor_id", "items")
    )


# ---- summaries ------------------------------------------------------------------------------------

def merge_device_first_active(spark: SparkSession, root: str) -> DataFrame:
    return S.first_active(_inputs(spark, root).ctx, "prop_device_id")


def merge_user_first_active(spark: SparkSession, root: str) -> DataFrame:
    return S.first_active(_inputs(spark, root).ctx, "prop_user_id")


def device_daily(spark: SparkSession, root: str) -> DataFrame:
    ctx = _inputs(spark, root).ctx
    return S.device_daily(ctx, S.first_active(ctx, "prop_device_id"))


def user_daily(spark: SparkSession, root: str) -> DataFrame:
    ctx = _inputs(spark, root).ctx
    return S.user_daily(ctx, S.first_active(ctx, "prop_user_id"))


def content_item_device_daily(spark: SparkSession, root: str) -> DataFrame:
    return S.content_item_device_daily(_inputs(spark, root).ctx)


# ---- store, install, attribution and ad-spend feeds -----------------------------------------------

def load_ios_sales(spark: SparkSession, root: str) -> DataFrame:
    return FD.load_ios_sales(_inputs(spark, root).t.ios_sales_report)


def load_android_installs(spark: SparkSession, root: str) -> DataFrame:
    return FD.load_android_installs(_inputs(spark, root).t.android_installs)


def load_attributed_installs(spark: SparkSession, root: str) -> DataFrame:
    return FD.load_attributed_installs(_inputs(spark, root).t.attributed_installs, params.ATTRIBUTION_WINDOW_DAYS)


def load_ad_spend(spark: SparkSession, root: str) -> DataFrame:
    return FD.load_ad_spend(_inputs(spark, root).t.ad_spend)


def store_units_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return DL.store_units_breakdown(load_ios_sales(spark, root))


def top_countries_by_downloads(spark: SparkSession, root: str) -> DataFrame:
    return DL.top_countries_by_downloads(load_ios_sales(spark, root))


def build_download_detail(spark: SparkSession, root: str) -> DataFrame:
    return DL.build_download_detail(load_ios_sales(spark, root), load_android_installs(spark, root))


def download_daily(spark: SparkSession, root: str) -> DataFrame:
    return DL.download_daily(build_download_detail(spark, root))


def densify_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return DL.densify_daily_metrics(spark, download_daily(spark, root))


def attributed_download_daily(spark: SparkSession, root: str) -> DataFrame:
    return DL.attributed_download_daily(spark, load_attributed_installs(spark, root))


# ---- videos ------------------------------------------------------------------------------------------


# ---- visitors, retention and reports ---------------------------------------------------------------

def _daily_summaries(i: Inputs):
    """device_daily and user_daily over every business day (retention looks one day past the range)."""
    ctx = i.ctx
    dev = S.device_daily(ctx, S.first_active(ctx, "prop_device_id"), None, None)
    usr = S.user_daily(ctx, S.first_active(ctx, "prop_user_id"), None, None)
    return dev, usr


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return R.cohort_retention(_inputs(spark, root).ctx)


def monthly_active_visitors(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_active_visitors(spark, _inputs(spark, root).ctx)


def stitch_people(spark: SparkSession, root: str) -> DataFrame:
    """Every device and account of the detail table with the person it belongs to."""
    i = _inputs(spark, root)
    shared_dir(spark)
    return stitch(i.detail)


def similar_posts(spark: SparkSession, root: str) -> DataFrame:
    """For each post, the ten posts most alike in audience."""
    i = _inputs(spark, root)
    shared_dir(spark)
    return posts_alike(C.visitor_identity(i.detail))


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_daily_visitors(_inputs(spark, root).ctx)


def approx_monthly_active_visitors(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_monthly_active_visitors(R.daily_visitor_sketches(_inputs(spark, root).ctx))


def session_duration_daily(spark: SparkSession, root: str) -> DataFrame:
    return R.session_duration_daily(_inputs(spark, root).ctx)


def distinct_view_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (visitor, post) pairs and visitors per day and channel, over channel views."""
    rows = C.resolve_channel(_inputs(spark, root).ctx, params.COL5).filter(
        F.col("event_name").isin(*params.COL5) & F.col("visitor_id").isNotNull() & F.col("post_code").isNotNull()
        & F.col("module").isNotNull() & F.col("column_id").isNotNull() & F.col("dt").isNotNull())
    keys = ["dt", "module", "column_id"]
    pairs = rows.select(*keys, "visitor_id", "post_code").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("pairs"))
    vis = rows.select(*keys, "visitor_id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("visitors"))
    return pairs.join(vis, keys)


def dedupe_posts(spark: SparkSession, root: str) -> DataFrame:
    return R.dedupe_posts(_inputs(spark, root).t.posts)


def dedupe_channels(spark: SparkSession, root: str) -> DataFrame:
    return R.dedupe_channels(_inputs(spark, root).t.channels)


def report_daily_total(spark: SparkSession, root: str) -> DataFrame:
    return R.report_daily_total(*_daily_summaries(_inputs(spark, root)))


def device_retention_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Devices per day and platform with the shares that return to it after 1, 7 and 30 days."""
    return R.device_retention_by_platform(_daily_summaries(_inputs(spark, root))[0])


# Day from which on returns are predicted.
PREDICTION_DAY = _dt.date(2024, 12, 25)


def predict_device_return(spark: SparkSession, root: str) -> DataFrame:
    """How likely each recently active device is to return within a week, and whether it did."""
    from .prediction import predict_device_return as predict
    return predict(_daily_summaries(_inputs(spark, root))[0], PREDICTION_DAY)


def report_daily_new(spark: SparkSession, root: str) -> DataFrame:
    dev, usr = _daily_summaries(_inputs(spark, root))
    return R.report_daily_new(dev, usr, download_daily(spark, root))


def report_tryon_confirm(spark: SparkSession, root: str) -> DataFrame:
    return R.report_tryon_confirm(spark, _inputs(spark, root).ctx)


def report_tryon_add_cart(spark: SparkSession, root: str) -> DataFrame:
    return R.report_tryon_add_cart(spark, _inputs(spark, root).ctx)


def shopping_funnel(spark: SparkSession, root: str) -> DataFrame:
    return R.shopping_funnel(spark, _inputs(spark, root).ctx)


def report_post_tryon_confirm(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return R.report_post_tryon_confirm(i.ctx, i.t.posts)


def report_product_tryon(spark: SparkSession, root: str) -> DataFrame:
    return R.report_product_tryon(_inputs(spark, root).ctx)


def report_home_module(spark: SparkSession, root: str) -> DataFrame:
    return R.report_home_module(spark, _inputs(spark, root).ctx)


def weighted_rate_rollup(spark: SparkSession, root: str) -> DataFrame:
    return R.weighted_rate_rollup(report_home_module(spark, root))


def report_duration_frequency(spark: SparkSession, root: str) -> DataFrame:
    return R.report_duration_frequency(spark, _inputs(spark, root).ctx)


# ---- attribution and engagement -----------------------------------------------------------------------


# ---- jobs that write tables ---------------------------------------------------------------------------
# Each runs against a fresh warehouse in the session's shared folder and returns what it wrote.

def _warehouse(spark: SparkSession, label: str):
    from ..session import new_work_dir
    from .warehouse import Warehouse
    return Warehouse(spark, new_work_dir(spark, label))


def _built(spark: SparkSession, root: str, label: str):
    """A warehouse holding the raw events of all logs, their detail rows and the ledger."""
    from . import pipeline as P
    t = _inputs(spark, root).t
    wh = _warehouse(spark, label)
    P.seed_ledger(wh, t.file_ledger)
    P.ingest(wh, t.app_log, params.RUN_TS, register_files=False)
    P.build_detail(wh, t.app_users, t.tenant_domains, params.RUN_TS)
    return wh, t


def stored_events(spark: SparkSession, root: str, label: str):
    """A warehouse with the events of every log file, their detail rows, first-active days and summaries."""
    from . import pipeline as P
    from ..operators.refresh import register_files
    t = _inputs(spark, root).t
    wh = _warehouse(spark, label)
    P.seed_ledger(wh, register_files(t.file_ledger.limit(0), t.app_log))
    P.ingest(wh, t.app_log, params.RUN_TS, register_files=False)
    P.build_detail(wh, t.app_users, t.tenant_domains, params.RUN_TS)
    P.refresh_summaries(wh, params.RUN_TS)
    return wh, t


def register_log_files(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after a detail build over the logs, then registration of files it did not list."""
    from . import pipeline as P
    wh, t = _built(spark, root, "ledger")
    P.register(wh, t.app_log)
    return wh.table(P.LEDGER).select("oss_key", "record_state", "analyze_state", "device_info_analyze_state",
                                     "first_pay_state")


# Purge parameters of the replay drill: one arrival date and the retried files.
PURGE_FILE_DATE = _dt.date(2024, 11, 3)
RETRY_SUFFIX = "-retry.log"


def purge_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows left after purging one file date and every retried file from raw and detail tables."""
    from . import pipeline as P
    wh, t = _built(spark, root, "purge")
    keys = wh.table(P.RAW).select("oss_key").filter(F.col("oss_key").endswith(RETRY_SUFFIX)).distinct()
    P.purge_files(wh, PURGE_FILE_DATE, keys)
    return wh.table(P.RAW).select("oss_key", "line_no", "logAt", "event_name", "prop_device_id")


def replay_file_date(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows after purging one arrival date and loading it again."""
    from . import pipeline as P
    wh, t = _built(spark, root, "replay")
    P.replay_file_date(wh, t.app_log, PURGE_FILE_DATE, t.app_users, t.tenant_domains, params.RUN_TS)
    return wh.table(P.DETAIL).select("hash_id", "raw_event_id", "oss_key", "event_name", "product_code", "post_code")


def lookback_dates(spark: SparkSession, root: str) -> DataFrame:
    from ..operators.refresh import lookback_dates as lookback
    return lookback(spark, build_download_detail(spark, root), params.AS_OF)


def nightly_run(spark: SparkSession, root: str) -> DataFrame:
    """The step log of one full nightly run: feeds, ingest, detail, summaries, reports."""
    from . import pipeline as P
    t = _inputs(spark, root).t
    wh = _warehouse(spark, "nightly")
    return P.nightly_run(spark, wh, t, "nightly", params.AS_OF, params.RUN_TS)
