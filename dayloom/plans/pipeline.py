"""Jobs that write tables: ingest, detail build, purge and replay, incremental refresh, nightly run.

All jobs read and write one Warehouse. The event tables are partitioned so
that each job rewrites only what it touched:

- raw_events by file date (oss_key_date): ingest replaces the rows of its
  files, a purge rewrites the file dates it removes rows from;
- detail by business day (dt): a detail build replaces, within the days its
  batch touches, the rows of the batch's files; summaries and reports read
  only the days they refresh (partition pruning);
- summaries and reports by dt, replaced day by day.

Every stored row carries update_time, the clock of the run that wrote it;
refreshes compare these stamps to find changed days. The file ledger is
written back only after the rows it vouches for are written, so a failed run
leaves its files pending and a rerun repeats them without doubling rows.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import params
from ..operators import refresh as RF
from ..operators.context import with_context
from ..operators.detail import DETAIL_COLUMNS, build_event_detail
from ..session import stored
from ..sources import feeds as FD
from ..sources.event_logs import event_rejects, file_lineage, ingest_event_logs
from ..sources.log_files import read_log_lines
from ..sources.tables import SCHEMAS, Tables
from . import downloads as DL
from . import engagement as G
from . import feeds as FT
from . import reports as R
from . import summaries as S
from . import videos as V
from .warehouse import EMPTIED, STAMP, Warehouse

RAW = "raw_events"
REJECTS = "raw_rejects"
LEDGER = "file_ledger"
DETAIL = "detail"
DEVICE_FIRST = "device_first_active"
USER_FIRST = "user_first_active"
DEVICE_DAILY = "device_daily"
USER_DAILY = "user_daily"
ITEMS_DAILY = "content_item_device_daily"
RUN_STEPS = "run_steps"
# SHA-256 of the ids of users whose lines are not stored any more.
ERASED = "erased_users"
# Stored feeds that reports depend on.
FEEDS = ("download_detail", "attributed_installs", "video_daily", FT.AD_SPEND)

# Events that one step of a detail build shuffles; more are built in several steps.
EVENTS_AT_ONCE = 5_000_000

# The daily reports, in the order a refresh runs them.
REPORTS = (
    "report_daily_total", "report_daily_new", "report_content_performance", "report_tryon_confirm",
    "report_tryon_add_cart", "report_post_tryon_confirm", "report_post_performance",
    "report_column_performance", "report_product_tryon", "report_home_module",
    "report_duration_frequency", "report_investor", "shopping_funnel",
    "device_retention_by_platform", "ad_spend_daily",
)


def _days(df: DataFrame, col: str = "dt") -> list[_dt.date]:
    """A short, bounded day list brought to the driver (days, never rows)."""
    return sorted(r[0] for r in df.select(col).filter(F.col(col).isNotNull()).distinct().collect())


# ---- ingest and the ledger ------------------------------------------------------------------------

def seed_ledger(wh: Warehouse, ledger: DataFrame) -> None:
    """Start the stored ledger from a delivered one (once)."""
    if not wh.exists(LEDGER):
        wh.overwrite(LEDGER, ledger.select("oss_key", *RF.LEDGER_FLAGS))


def ingest(wh: Warehouse, lines: DataFrame, run_ts: _dt.datetime,
           register_files: bool = True, clock: _dt.datetime | None = None) -> None:
    """Store accepted lines in raw_events, refused ones in raw_rejects, then register the files.

    Rows that an earlier, stopped run stored for the same files are replaced.
    Rows are stamped with `run_ts`; a line without a client time takes `clock`
    (default `run_ts`). Lines of erased users are left out.
    """
    wanted = without_erased(wh, lines)
    raw = wh.stamp(ingest_event_logs(wanted, clock or run_ts), run_ts)
    replace_by_file(wh, RAW, raw, "oss_key_date")
    dated = file_lineage(event_rejects(wanted).withColumn("oss_create_at", F.lit(0).cast("bigint")))
    replace_by_file(wh, REJECTS, wh.stamp(dated.select("oss_key", "line_no", "reason", "prop_user_id", "oss_key_date"), run_ts),
                    "oss_key_date")
    if register_files:
        register(wh, lines)


def without_erased(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Log lines of users who were not erased."""
    if not wh.exists(ERASED):
        return lines
    return lines.join(wh.table(ERASED), F.sha2("properties.user_id", 256) == F.col("user_hash"), "left_anti")


def load_log_files(wh: Warehouse, root: str, run_ts: _dt.datetime) -> None:
    """Load the delivered log files below `root` into the raw and reject tables and register them.

    Loading a file again replaces its rows.
    """
    if not wh.exists(LEDGER):
        seed_ledger(wh, wh.spark.createDataFrame([], SCHEMAS["file_ledger"]))
    # The files are opened and parsed once, however many tables their lines go to.
    with stored(read_log_lines(wh.spark, root), "log-lines") as lines:
        ingest(wh, lines, run_ts)


def register(wh: Warehouse, lines: DataFrame) -> None:
    ledger = wh.table(LEDGER)
    wh.overwrite(LEDGER, RF.register_files(ledger, lines.select("oss_key")))


def _date_runs(events: DataFrame, most: int) -> list[list[_dt.date]]:
    """The file dates in order, cut into runs of at most `most` events; a larger date is a run of its own."""
    runs, room = [], 0
    for date, n in sorted(events.groupBy("oss_key_date").count().collect()):
        if n > room:
            runs.append([])
            room = most
        runs[-1].append(date)
        room -= n
    return runs


def build_detail(wh: Warehouse, users: DataFrame, domains: DataFrame, run_ts: _dt.datetime) -> list[_dt.date]:
    """Build detail rows of pending files, replace them by file within the touched days, mark the files.

    Copies of an event lie in one file, so a large batch is built a run of file dates at a time, and
    the disk that its shuffled rows take doesn't grow with it. Returns the business days the batch touched.
    """
    ledger = wh.table(LEDGER)
    pending_raw = wh.table(RAW).join(RF.pending_keys(ledger).distinct(), "oss_key", "left_semi")
    days = set()
    for dates in _date_runs(pending_raw, EVENTS_AT_ONCE) or [[]]:
        events = pending_raw.filter(F.col("oss_key_date").isin(*dates))
        rows = with_context(build_event_detail(events, users, domains).select(*DETAIL_COLUMNS))
        with stored(wh.stamp(rows, run_ts), "detail-batch") as batch:
            replace_by_file(wh, DETAIL, batch)
            days.update(_days(batch))
    # The ledger is written only after the detail rows: a failure above leaves the files pending.
    scanned = pending_raw.select("oss_key")
    if wh.exists(REJECTS):  # a file whose lines were all refused is done too
        scanned = scanned.union(wh.table(REJECTS).select("oss_key"))
    wh.overwrite(LEDGER, RF.mark_analysed(wh.table(LEDGER), scanned))
    return sorted(days)


def _holding(part: str, values: Collection) -> Column:
    """True for the partitions of these values; None is that of rows without one."""
    return F.coalesce(F.col(part).isin(*(v for v in values if v is not None)), F.lit(None in values))


def replace_by_file(wh: Warehouse, table: str, batch: DataFrame, part: str = "dt") -> None:
    """Within the days the batch touches, drop stored rows of the batch's files, then add the batch.

    Only days that hold such rows are rewritten, with a copy of them on the way; new files are just added.
    """
    if not wh.exists(table):
        wh.append(table, batch, [part])
        return
    # Rows without a business day share one partition; keep other files' rows there too.
    touched = wh.table(table).filter(_holding(part, [*_days(batch, part), None]))
    keys = batch.select("oss_key").distinct()
    again = {r[0] for r in touched.join(keys, "oss_key", "left_semi").select(part).distinct().collect()}
    if again:
        kept = touched.filter(_holding(part, again)).join(keys, "oss_key", "left_anti")
        with stored(kept.unionByName(wh._ordered(table, batch).filter(_holding(part, again))), "merged") as merged:
            wh.replace_partitions(table, merged, again, part)
    wh.append(table, batch.filter(~_holding(part, again)))


def drop_rows(wh: Warehouse, gone: DataFrame, key: str) -> None:
    """Remove the detail, rejected and raw rows whose `key` is among those gone; only partitions that hold some are rewritten."""
    for table, part in ((DETAIL, "dt"), (REJECTS, "oss_key_date"), (RAW, "oss_key_date")):
        if not wh.exists(table):
            continue
        t = wh.table(table)
        touched = {r[0] for r in t.join(gone, key, "left_semi").select(part).distinct().collect()}
        if touched:
            remaining = t.filter(_holding(part, touched)).join(gone, key, "left_anti")
            with stored(remaining, "remaining") as rows:
                wh.replace_partitions(table, rows, touched, part)


def purge_files(wh: Warehouse, file_date: _dt.date | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Remove raw, rejected and detail rows of one file date and/or listed files; their ledger rows become pending.

    Only partitions that held purged rows are rewritten. Returns the purged keys.
    """
    held = wh.table(RAW).select("oss_key")
    if wh.exists(REJECTS):
        held = held.union(wh.table(REJECTS).select("oss_key"))
    gone = RF.purged_keys(held, file_date, keys).checkpoint(eager=True)
    drop_rows(wh, gone, "oss_key")
    wh.overwrite(LEDGER, RF.mark_files(wh.table(LEDGER), gone, 0))
    return gone


def replay_file_date(wh: Warehouse, lines: DataFrame, file_date: _dt.date, users: DataFrame,
                     domains: DataFrame, run_ts: _dt.datetime) -> None:
    """Purge one arrival date, re-ingest its files and rebuild their detail rows.

    Safe to repeat: the purge removes whatever an earlier replay wrote.
    """
    purge_files(wh, file_date=file_date)
    day_lines = lines.filter(RF.file_date_segment(F.col("oss_key")) == F.lit(file_date.isoformat()))
    ingest(wh, day_lines, run_ts)
    build_detail(wh, users, domains, run_ts)


# ---- summaries --------------------------------------------------------------------------------------

def replace_ids(wh: Warehouse, table: str, key: str, ids: DataFrame, rows: DataFrame) -> None:
    """Put rows (key, first_active_date and stamp) in place of all stored ones of the ids.

    The table is stored in buckets by a hash of the id, and only those of the ids are rewritten.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(params.FIRST_ACTIVE_BUCKETS)).cast("int")
    new = rows.select(key, "first_active_date", STAMP, bucket.alias("bucket"))
    if not wh.exists(table):
        wh.replace_partitions(table, new.repartition("bucket"), partition_by="bucket")
        return
    touched = {r[0] for r in ids.select(bucket).distinct().collect()}
    if touched:
        others = wh.table(table).filter(F.col("bucket").isin(*touched)).join(ids, key, "left_anti")
        wh.replace_partitions(table, others.unionByName(new).repartition("bucket").checkpoint(), touched, "bucket")


def _merge_first(wh: Warehouse, table: str, new_rows: DataFrame, key: str, run_ts) -> None:
    """Upsert first-active days from new rows; only inserted and moved rows are written and get a new stamp."""
    existing = wh.table(table) if wh.exists(table) else None
    merged = S.merge_first_active(existing, S.first_active(new_rows, key), key)
    changed = wh.stamp(merged.filter("changed"), run_ts).select(key, "first_active_date", STAMP).checkpoint()
    replace_ids(wh, table, key, changed.select(key), changed)


def outdated_days(wh: Warehouse, rows: DataFrame) -> list[_dt.date]:
    """Days whose summaries show another first-active day than the stored one, for the devices and users of the rows.

    What is stored is compared, so a run that was stopped between the two writes is caught up on.
    """
    days = set()
    for first, daily, key in ((DEVICE_FIRST, DEVICE_DAILY, "prop_device_id"), (USER_FIRST, USER_DAILY, "prop_user_id")):
        if wh.exists(daily):
            known = wh.table(first).select(key, F.col("first_active_date").alias("_first"))
            shown = wh.table(daily).join(rows.select(key).distinct(), key, "left_semi").join(known, key, "left")
            days.update(_days(shown.filter(~F.col("first_active_date").eqNullSafe(F.col("_first")))))
    return sorted(days)


def write_summaries(wh: Warehouse, detail: DataFrame, days: list[_dt.date], run_ts: _dt.datetime) -> None:
    """Replace the three daily summaries of the days by those of the detail rows."""
    ctx = detail.filter(F.col("dt").isin(*days))
    dev = S.device_daily(ctx, wh.table(DEVICE_FIRST), None, None)
    usr = S.user_daily(ctx, wh.table(USER_FIRST), None, None)
    items = S.content_item_device_daily(ctx, None, None)
    for name, df in ((DEVICE_DAILY, dev), (USER_DAILY, usr), (ITEMS_DAILY, items)):
        wh.replace_partitions(name, wh.stamp(df, run_ts), days)


def refresh_summaries(wh: Warehouse, run_ts: _dt.datetime,
                      days: list[_dt.date] | None = None) -> list[_dt.date]:
    """Refresh first-active tables and the three daily summaries for changed days.

    Changed days are those of detail rows stamped after the summaries' watermark
    (or `days` when given). First-active tables are merged first; all days of a
    device or user whose first-active day moved earlier are refreshed too.
    Returns the refreshed days.
    """
    detail = wh.table(DETAIL)
    targets = [wh.table(t) if wh.exists(t) else None for t in (DEVICE_DAILY, USER_DAILY, ITEMS_DAILY)]
    if days is None:
        wm = RF.watermark(targets)
        new_rows = detail.filter(F.col(STAMP) > F.lit(wm).cast("timestamp_ntz"))
        changed = _days(new_rows)
    else:
        new_rows = detail.filter(F.col("dt").isin(*days))
        changed = sorted(days)
    if not changed:
        return []
    _merge_first(wh, DEVICE_FIRST, new_rows, "prop_device_id", run_ts)
    _merge_first(wh, USER_FIRST, new_rows, "prop_user_id", run_ts)
    todo = sorted({*changed, *outdated_days(wh, new_rows)})
    write_summaries(wh, detail, todo, run_ts)
    return todo


# ---- reports ----------------------------------------------------------------------------------------

def report_builders(spark: SparkSession, wh: Warehouse, t: Tables,
                    as_of: _dt.date) -> dict[str, Callable[[_dt.date, _dt.date], DataFrame]]:
    """Each report as a function of its first and last day, over the stored detail and summaries."""
    ctx = wh.table(DETAIL)
    dev, usr, items = wh.table(DEVICE_DAILY), wh.table(USER_DAILY), wh.table(ITEMS_DAILY)
    if wh.exists(FT.SALES):  # deliveries are loaded into stored tables
        sales, installs, attributed = (wh.table(n) for n in (FT.SALES, FT.INSTALLS, FT.ATTRIBUTION))
    else:
        sales, installs = FD.load_ios_sales(t.ios_sales_report), FD.load_android_installs(t.android_installs)
        attributed = FD.load_attributed_installs(t.attributed_installs, params.ATTRIBUTION_WINDOW_DAYS)
    videos = V.video_daily(V.conform_catalog(t.video_catalog), V.conform_snapshots(t.video_snapshots), as_of)
    spend = wh.table(FT.AD_SPEND) if wh.exists(FT.AD_SPEND) else FD.load_ad_spend(t.ad_spend).withColumn("dt", F.to_date("date"))
    return {
        "report_daily_total": lambda a, b: R.report_daily_total(dev, usr, a, b),
        "report_daily_new": lambda a, b: R.report_daily_new(
            dev, usr, DL.download_daily(DL.build_download_detail(sales, installs, a, b)), a, b),
        "report_content_performance": lambda a, b: G.report_content_performance(ctx, a, b),
        "report_tryon_confirm": lambda a, b: R.report_tryon_confirm(spark, ctx, a, b),
        "report_tryon_add_cart": lambda a, b: R.report_tryon_add_cart(spark, ctx, a, b),
        "shopping_funnel": lambda a, b: R.shopping_funnel(spark, ctx, a, b),
        "report_post_tryon_confirm": lambda a, b: R.report_post_tryon_confirm(ctx, t.posts, a, b),
        "report_post_performance": lambda a, b: G.report_post_performance(ctx, t.posts, t.channels, a, b),
        "report_column_performance": lambda a, b: G.report_column_performance(ctx, t.posts, t.channels, a, b),
        "report_product_tryon": lambda a, b: R.report_product_tryon(ctx, a, b),
        "report_home_module": lambda a, b: R.report_home_module(spark, ctx, a, b),
        "report_duration_frequency": lambda a, b: R.report_duration_frequency(spark, ctx, a, b, as_of),
        "report_investor": lambda a, b: R.report_investor(
            spark, videos, DL.attributed_download_daily(spark, attributed, a, b), dev, usr, items, a, b, as_of),
        "device_retention_by_platform": lambda a, b: R.device_retention_by_platform(dev, a, b, as_of),
        "ad_spend_daily": lambda a, b: DL.ad_spend_daily(S.in_days(spend, a, b), attributed),
    }


def changed_feed_days(wh: Warehouse, reports: list[DataFrame | None], as_of: _dt.date) -> list[_dt.date]:
    """Days whose stored feed rows changed, or went, after the reports were written."""
    tables = [wh.table(f) for f in FEEDS if wh.exists(f)]
    if wh.exists(EMPTIED):
        tables.append(wh.table(EMPTIED).filter(F.col("source").isin(*FEEDS)))
    return sorted({d for t in tables for d in _days(RF.changed_dates(t, reports, as_of))})


def report_days(wh: Warehouse, as_of: _dt.date) -> list[_dt.date]:
    """The one day list every report refreshes (see operators.refresh.report_refresh_dates)."""
    reports = [wh.table(r) if wh.exists(r) else None for r in REPORTS]
    dev = wh.table(DEVICE_DAILY)
    dev_changed = RF.changed_dates(dev, reports, as_of)
    usr_changed = RF.changed_dates(wh.table(USER_DAILY), reports, as_of)
    days = RF.report_refresh_dates(dev, dev_changed, usr_changed, as_of)
    return sorted({*_days(days), *changed_feed_days(wh, reports, as_of)})


def month_days(days: list[_dt.date], as_of: _dt.date) -> list[_dt.date]:
    """Every day up to as_of of the months that the days lie in."""
    months = {(d.year, d.month) for d in days}
    spans = ((_dt.date(y, m, 1) + _dt.timedelta(days=n) for n in range(31)) for y, m in months)
    return sorted(d for span in spans for d in span if (d.year, d.month) in months and d <= as_of)


def refresh_reports(spark: SparkSession, wh: Warehouse, t: Tables, as_of: _dt.date,
                    run_ts: _dt.datetime, days: list[_dt.date] | None = None,
                    only: tuple[str, ...] = REPORTS) -> list[_dt.date]:
    """Replace the listed days in every report, in a fixed order; the first failure stops the run.

    Listed days that a report leaves without rows are emptied. Returns the days.
    """
    todo = report_days(wh, as_of) if days is None else sorted(days)
    if not todo:
        return []
    builders = report_builders(spark, wh, t, as_of)
    for name in REPORTS:
        if name not in only:
            continue
        # Monthly visitors of a whole month move with any of its days.
        own = sorted({*todo, *month_days(todo, as_of)}) if name == "report_duration_frequency" else todo
        df = builders[name](own[0], own[-1]).filter(F.col("dt").isin(*own))
        wh.replace_partitions(name, wh.stamp(df, run_ts), own)
    return todo


# ---- nightly run ------------------------------------------------------------------------------------

def nightly_steps(spark: SparkSession, wh: Warehouse, t: Tables, as_of: _dt.date,
                  run_ts: _dt.datetime) -> list[tuple[str, Callable[[], object]]]:
    """The steps of one nightly run, in order: feeds, events, detail, summaries, reports."""
    d = _dt.timedelta
    lo = as_of - d(days=params.DOWNLOAD_LOOKBACK_DAYS)

    def feeds():
        ios = FD.load_ios_sales(t.ios_sales_report)
        android = FD.load_android_installs(t.android_installs)
        yesterday = as_of - d(days=1)
        wh.replace_changed("download_detail", DL.build_download_detail(ios, android, lo, yesterday), run_ts, lo, yesterday)
        attributed = FD.load_attributed_installs(t.attributed_installs, params.ATTRIBUTION_WINDOW_DAYS)
        wh.replace_changed("attributed_installs", attributed, run_ts,
                           as_of - d(days=params.ATTRIBUTION_WINDOW_DAYS - 1), as_of)
        FT.store_ad_spend(wh, t.ad_spend, run_ts)
        videos = V.video_daily(V.conform_catalog(t.video_catalog), V.conform_snapshots(t.video_snapshots), as_of)
        wh.replace_changed("video_daily", videos, run_ts, as_of - d(days=params.VIDEO_WINDOW_DAYS - 1), as_of)

    def events():
        seed_ledger(wh, t.file_ledger)
        arrived = t.app_log.join(wh.table(LEDGER).filter(F.col("record_state") == 1).select("oss_key"),
                                 "oss_key", "left_anti")
        if wh.exists(RAW):
            ingest(wh, arrived, run_ts)
        else:
            ingest(wh, t.app_log, run_ts)

    return [
        ("feeds", feeds),
        ("ingest", events),
        ("detail", lambda: build_detail(wh, t.app_users, t.tenant_domains, run_ts)),
        ("summaries", lambda: refresh_summaries(wh, run_ts)),
        ("reports", lambda: refresh_reports(spark, wh, t, as_of, run_ts)),
    ]


def nightly_run(spark: SparkSession, wh: Warehouse, t: Tables, run_id: str, as_of: _dt.date,
                run_ts: _dt.datetime, stop_after: str | None = None) -> DataFrame:
    """Run every step in order; a step recorded as done for `run_id` is skipped (resume after a stop).

    A failing step raises and leaves later steps undone; rerunning with the
    same run_id resumes at that step. `stop_after` ends the run early after
    the named step (a planned stop). Returns the step log of the run.
    """
    schema = "run_id string, step string, seconds double, finished_at timestamp_ntz"
    if not wh.exists(RUN_STEPS):
        wh.append(RUN_STEPS, spark.createDataFrame([], schema))
    done = {r[0] for r in wh.table(RUN_STEPS).filter(F.col("run_id") == run_id).select("step").collect()}
    for name, step in nightly_steps(spark, wh, t, as_of, run_ts):
        if name in done:
            continue
        t0 = time.perf_counter()
        step()
        row = [(run_id, name, round(time.perf_counter() - t0, 3), _dt.datetime.now())]
        wh.append(RUN_STEPS, spark.createDataFrame(row, schema))
        if name == stop_after:
            break
    return wh.table(RUN_STEPS).filter(F.col("run_id") == run_id)
