"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Removes the shuffled rows of a query when it ends, not when memory is next cleaned up.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings every job relies on: UTC session clock, runtime re-planning and
# skew splitting of shuffle joins.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Half the size of the default for tables full of fingerprints.
    "spark.sql.parquet.compression.codec": "zstd",
    # JSON objects with a repeated key keep the last value instead of failing to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Jobs run many queries in a row.
    SHUFFLE_CLEANUP: "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the engine's settings."""
    builder = SparkSession.builder.master(master).config("spark.ui.enabled", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in {**SESSION_CONF, **extra}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for k, v in SESSION_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for materialised tables: the cluster's checkpoint dir.

    When the session names none (a local run or a test), a fresh folder is made
    and registered as the checkpoint dir.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if not configured:
        configured = tempfile.mkdtemp(prefix="dayloom-")
        spark.conf.set("spark.checkpoint.dir", configured)
        try:
            spark.sparkContext.setCheckpointDir(configured)
        except Exception:
            pass
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def stored(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """The rows of `df`, written once to a folder of their own, which is removed afterwards.

    Compressed columns take a small part of the room of a checkpoint, which stays until the session ends.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
