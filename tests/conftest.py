import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from dayloom.session import SESSION_CONF


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
    )
    for k, v in SESSION_CONF.items():
        builder = builder.config(k, v)
    s = builder.getOrCreate()
    if not s.conf.get("spark.checkpoint.dir", None):
        d = tempfile.mkdtemp(prefix="dayloom-test-")
        s.conf.set("spark.checkpoint.dir", d)
        s.sparkContext.setCheckpointDir(d)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (and odd), named by TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


EVENT = """dt date, event_ts timestamp, event_name string, visitor_id string, prop_device_id string, prop_user_id string, platform string,
raw_event_id string, hash_id string, product_code string, post_code string, args_star string, args_magazine string, args_brand string,
args_blogger string, args_sku string, args_page_key string, args_session_duration decimal(38,9)"""


@pytest.fixture(scope="session")
def events(spark):
    """Makes detail rows with context from dicts: `day` and `hour` of December 2024, `name`, `visitor` and other columns.

    An id not given is the row's place, and a column not given is NULL.
    """
    def make(*rows):
        full = []
        for i, row in enumerate(rows):
            day = row.pop("day", 1)
            at = day and dt.datetime(2024, 12, day, row.pop("hour", 12), tzinfo=dt.timezone.utc)
            full.append({"dt": day and at.date(), "event_ts": at, "event_name": row.pop("name", None), "visitor_id": row.pop("visitor", None),
                         "raw_event_id": f"e{i:03}", "hash_id": f"h{i:03}"} | row)
        columns = [c.split()[0] for c in EVENT.replace("(38,9)", "").split(",")]
        return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in full], EVENT)
    return make
