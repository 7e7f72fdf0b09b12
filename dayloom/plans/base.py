"""Shared inputs of the query plans: the raw event table and the detail table with context."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from .. import params
from ..operators.context import with_context
from ..operators.detail import build_event_detail
from ..sources.event_logs import ingest_event_logs
from ..session import new_work_dir
from ..sources.tables import Tables

# Columns of the detail rows with context that summaries and reports read.
REPORT_COLUMNS = (
    "hash_id", "raw_event_id", "oss_key", "event_name", "dt", "event_ts", "visitor_id", "platform",
    "prop_device_id", "prop_user_id", "product_code", "post_code", "args_page_key", "args_star",
    "args_magazine", "args_brand", "args_blogger", "args_sku", "args_session_duration",
)


class Inputs:
    """Tables of one input folder and the plans derived from them, built once per instance."""

    def __init__(self, spark: SparkSession, root: str, run_ts: _dt.datetime = params.RUN_TS):
        self.spark = spark
        self.t = Tables(spark, root)
        self.run_ts = run_ts
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def raw(self) -> DataFrame:
        return self._get("raw", lambda: ingest_event_logs(self.t.app_log, self.run_ts))

    @property
    def detail(self) -> DataFrame:
        """Detail rows with every file treated as pending."""
        return self._get("detail", lambda: build_event_detail(self.raw, self.t.app_users, self.t.tenant_domains))

    @property
    def ctx(self) -> DataFrame:
        """The REPORT_COLUMNS of detail rows with row context, stored once in the shared folder.

        Every report reads this table several times (self-joins for last-view attribution,
        retention offsets, per-family aggregates). Storing it parses the logs once; as Parquet,
        so that each read takes only the columns and events it needs, and a lost executor
        costs no more than reading them again.
        """
        def build():
            path = new_work_dir(self.spark, "detail")
            with_context(self.detail).select(*REPORT_COLUMNS).write.parquet(path)
            return self.spark.read.parquet(path)
        return self._get("ctx", build)
