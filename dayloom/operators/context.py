"""Per-row context the summaries and reports share: business day, visitor, platform, channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import params
from ..functions.columns import clean_id, clean_sku, column_key, item_key, platform, visitor_id
from ..functions.zones import utc_instant, utc_wallclock, utc_wallclock_date


def business_day(df: DataFrame, zone: str = params.REPORT_ZONE) -> DataFrame:
    """event_ts: logAt_timestamp read in prop_timezone (NULL/empty = UTC); dt: its date in `zone`."""
    utc = df.withColumn("_utc", utc_wallclock("logAt_timestamp", "prop_timezone"))  # converted once for both
    return utc.withColumn("event_ts", utc_instant("_utc")).withColumn("dt", utc_wallclock_date("_utc", zone)).drop("_utc")


def visitor_identity(df: DataFrame) -> DataFrame:
    return df.withColumn("visitor_id", visitor_id())


def classify_platform(df: DataFrame) -> DataFrame:
    return df.withColumn("platform", platform())


def with_context(detail: DataFrame, zone: str = params.REPORT_ZONE) -> DataFrame:
    """Detail rows with dt, event_ts, visitor_id and platform."""
    return classify_platform(visitor_identity(business_day(detail, zone)))


def clean_ids(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("star_id", clean_id("args_star"))
        .withColumn("magazine_id", clean_id("args_magazine"))
        .withColumn("brand_id", clean_id("args_brand"))
        .withColumn("kol_id", clean_id("args_blogger"))
    )


def clean_skus(df: DataFrame) -> DataFrame:
    return df.withColumn("sku", clean_sku("args_sku"))


def resolve_channel(df: DataFrame, typed=params.DETAIL3) -> DataFrame:
    """module and column_id: a typed event fixes the module (from its name) and takes that cleaned id,
    even NULL; other events take the first non-NULL of the star, magazine and brand ids."""
    ids = {"star": clean_id("args_star"), "magazine": clean_id("args_magazine"), "brand": clean_id("args_brand")}
    name = F.col("event_name")
    typed_module = F.lit(None).cast("string")
    for ev in typed:
        kind = next(k for k in ids if f"_{k}_" in ev)
        typed_module = F.when(name == ev, F.lit(kind)).otherwise(typed_module)
    first_module = F.when(ids["star"].isNotNull(), F.lit("star")).when(
        ids["magazine"].isNotNull(), F.lit("magazine")).when(ids["brand"].isNotNull(), F.lit("brand"))
    module = F.when(name.isin(*typed), typed_module).otherwise(first_module)
    column = (
        F.when(module == "star", ids["star"]).when(module == "magazine", ids["magazine"])
        .when(module == "brand", ids["brand"])
    )
    return df.withColumn("module", module).withColumn("column_id", column)


def namespaced_item_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("item_key", item_key()).withColumn("column_key", column_key())
