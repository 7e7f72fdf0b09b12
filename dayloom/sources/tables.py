"""Access to the delivered input tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import prepare

# Declared schemas of the delivered inputs; reading with them never infers.
SCHEMAS = {
    "app_log": (
        "oss_key string, oss_create_at bigint, line_no int, logAt string, event_name string, "
        "session_id string, country string, properties struct<device_id:string, user_id:string, "
        "os:string, url:string, params:string, app_type:string, ua:string, share_code:string, "
        "version_type:string, timezone:string, app_version:string>, args string, ext string"
    ),
    "file_ledger": (
        "oss_key string, record_state int, analyze_state int, device_info_analyze_state int, first_pay_state int"
    ),
    "app_users": "user_id string, email string, registered_at timestamp_ntz",
    "posts": "post_id bigint, post_code string, title string, creator string, poster_user_id bigint",
    "channels": "user_id bigint, nickname string, kol_type int, status int",
    "tenant_domains": "domain string, tenant_code string, deleted int",
    "ad_spend": "report_day date, fetched_at timestamp_ntz, payload string",
    "ios_sales_report": ", ".join(
        f"{c} string"
        for c in (
            "provider provider_country sku developer title version product_type_identifier units "
            "developer_proceeds begin_date end_date customer_currency country_code currency_of_proceeds "
            "apple_identifier customer_price promo_code parent_identifier subscription period category cmb "
            "device supported_platforms proceeds_reason preserved_pricing client order_type"
        ).split()
    ),
    "android_installs": (
        "source_file string, date string, package_name string, country string, daily_device_installs bigint, "
        "daily_device_uninstalls bigint, daily_device_upgrades bigint, total_user_installs bigint, "
        "daily_user_installs bigint, daily_user_uninstalls bigint, active_device_installs bigint, "
        "install_events bigint, update_events bigint, uninstall_events bigint"
    ),
    "attributed_installs": (
        "platform string, app_id string, report_timezone string, fetched_at timestamp_ntz, date string, "
        "media_source string, campaign string, installs string"
    ),
    "video_catalog": "video_id string, channel string, published_at timestamp_ntz, create_time bigint, title string",
    "video_snapshots": "video_id string, channel string, collected_at timestamp_ntz, views string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table under its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazily read input tables of one folder; each table is read at most once per instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)  # the settings that the jobs over these tables rely on
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
