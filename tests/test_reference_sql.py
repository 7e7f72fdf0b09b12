"""Queries compared with their reference SQL, run by DuckDB over the same Parquet tables."""

import os

import duckdb
import pytest

from dayloom.plans import queries as Q
from dayloom.plans.downloads import STORE_UNITS_BREAKDOWN_SQL, TOP_COUNTRIES_BY_DOWNLOADS_SQL
from dayloom.plans.reports import DEDUPE_CHANNELS_SQL, DEDUPE_POSTS_SQL
from dayloom.sources.event_logs import FILE_LINEAGE_SQL
from dayloom.sources.feeds import LOAD_ANDROID_INSTALLS_SQL

CASES = [
    ("dedupe_channels", DEDUPE_CHANNELS_SQL, ["channels"]),
    ("file_lineage", FILE_LINEAGE_SQL, ["app_log"]),
    ("dedupe_posts", DEDUPE_POSTS_SQL, ["posts"]),
    ("load_android_installs", LOAD_ANDROID_INSTALLS_SQL, ["android_installs"]),
    ("store_units_breakdown", STORE_UNITS_BREAKDOWN_SQL, ["ios_sales_report"]),
    ("top_countries_by_downloads", TOP_COUNTRIES_BY_DOWNLOADS_SQL, ["ios_sales_report"]),
]


def _norm(rows):
    return sorted(tuple("<null>" if v is None else v for v in r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql,tables", CASES)
def test_matches_reference_sql(spark, data_dir, folder, name, sql, tables):
    root = os.path.join(data_dir, folder)
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    got = getattr(Q, name)(spark, root).collect()
    assert _norm(got) == _norm(want)
