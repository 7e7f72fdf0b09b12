"""Stored tables of one deployment: partitioned Parquet under a root folder.

Each table is an unmanaged Parquet table registered in its own database, so
writes go through Spark's own INSERT OVERWRITE: dynamic partition overwrite
replaces exactly the partitions a batch carries, and a static overwrite with
no rows empties a listed partition that the recomputation left without rows.
Nothing here deletes files itself; Spark's commit protocol does, which also
makes a retried task or a lost executor harmless.

Partitions are never overwritten from a plan that still reads them: merges are
stored in the session's shared folder first. A table
without partitions is replaced by switching to a new folder.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Stamp column of every stored row: when the run that wrote it started.
STAMP = "update_time"
# Days that a changed feed no longer has rows for: source, dt and stamp.
EMPTIED = "emptied_days"


OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, _dt.datetime):
        return f"TIMESTAMP_NTZ'{v.isoformat(sep=' ')}'"
    if isinstance(v, _dt.date):
        return f"DATE'{v.isoformat()}'"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(v)


class Warehouse:
    """Tables stored under `root`, registered in a database named after the root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.db = "dl_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.db}")

    def name(self, table: str) -> str:
        return f"{self.db}.{table}"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.db}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def partition_columns(self, table: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(f"{self.db}.{table}") if c.isPartition]

    def create(self, table: str, schema: StructType, partition_by: list[str] | None = None) -> None:
        """Register the table (empty when its folder holds no data yet)."""
        if self.exists(table):
            return
        parts = partition_by or []
        data = [f for f in schema.fields if f.name not in parts] + [schema[p] for p in parts]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data)
        part_sql = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({ddl}) USING parquet{part_sql} "
            f"LOCATION '{self.path(table)}'"
        )
        if parts and self._folder_exists(self.path(table)):
            # Register partitions an earlier run left in the folder.
            self.spark.sql(f"MSCK REPAIR TABLE {self.name(table)}")

    def _folder_exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def _ordered(self, table: str, df: DataFrame) -> DataFrame:
        cols = [c.name for c in self.spark.catalog.listColumns(f"{self.db}.{table}")]
        return df.select(*cols)

    @contextmanager
    def _overwriting(self, mode: str) -> Iterator[None]:
        """Set what an overwrite replaces, whatever the session's own setting is."""
        old = self.spark.conf.get(OVERWRITE_MODE)
        self.spark.conf.set(OVERWRITE_MODE, mode)
        try:
            yield
        finally:
            self.spark.conf.set(OVERWRITE_MODE, old)

    def stamp(self, df: DataFrame, run_ts: _dt.datetime) -> DataFrame:
        """Set the write stamp of every row to the run clock."""
        return df.withColumn(STAMP, F.lit(run_ts).cast("timestamp_ntz"))

    def replace_partitions(self, table: str, df: DataFrame, values=None, partition_by: str = "dt") -> None:
        """Replace the partitions `df` carries; listed `values` absent from `df` end up empty.

        None among the values is the partition of rows without a value.

        A new table is created partitioned by `partition_by`.

        `values` is a short list (report or refresh days), so the set of
        partitions that stay empty is computed on the driver from a distinct
        over the batch's partition column only.
        """
        self.create(table, df.schema, [partition_by])
        part = self.partition_columns(table)
        if len(part) != 1:
            raise ValueError(f"{table}: replace_partitions needs one partition column")
        p = part[0]
        out = self._ordered(table, df)
        with self._overwriting("dynamic"):
            out.write.insertInto(self.name(table), overwrite=True)
        if not values:
            return
        wanted = F.col(p).isin(*(v for v in values if v is not None)) | F.col(p).isNull()
        present = {r[0] for r in df.select(p).filter(wanted).distinct().collect()}
        data_cols = [f for f in out.schema.fields if f.name != p]
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        for v in set(values) - present:
            self.spark.sql(
                f"INSERT OVERWRITE {self.name(table)} PARTITION ({p} = {_sql_literal(v)}) SELECT {empty} WHERE false"
            )

    def replace_changed(self, table: str, df: DataFrame, run_ts: _dt.datetime, first: _dt.date | None = None,
                        last: _dt.date | None = None, covered: Iterable[_dt.date] = ()) -> None:
        """Replace the days of `df`, those covered and those from `first` to `last`, whose rows differ from the stored ones.

        Days that stay the same keep their stamp, so later refreshes pass them over. Days that end
        up without rows, and so without a stamp, are noted in EMPTIED first.
        """
        given = {r[0] for r in df.select("dt").distinct().collect()}
        days = list(given)
        if self.exists(table):
            row = F.xxhash64(*sorted(df.columns)).cast("decimal(38,0)")
            due = F.col("dt").isin(*{d for d in (*days, *covered) if d is not None}) | F.col("dt").isNull()
            if first is not None:
                due = due | F.col("dt").between(F.lit(first), F.lit(last))
            sides = [d.groupBy("dt").agg(F.count("*").alias("n"), F.sum(row).alias("h"))
                     for d in (df, self.table(table).filter(due))]
            # Days with different rows, or on one side only, have two different summaries or a single one.
            differ = sides[0].union(sides[1]).groupBy("dt").agg(
                F.count("*").alias("sides"), F.count_distinct("n", "h").alias("kinds")).filter("sides < 2 OR kinds > 1")
            days = [r[0] for r in differ.select("dt").collect()]
        if days or not self.exists(table):
            some = F.col("dt").isin(*(d for d in days if d is not None))
            rows = df.filter(some | F.col("dt").isNull() if None in days else some)
            if gone := [(table, d, run_ts) for d in days if d not in given]:
                self.append(EMPTIED, self.spark.createDataFrame(gone, f"source string, dt date, {STAMP} timestamp_ntz"))
            self.replace_partitions(table, self.stamp(rows, run_ts), days)

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace the whole of an unpartitioned table.

        The rows go to a folder of their own, which becomes the table's once it is complete, so a
        stop leaves either the old rows or the new ones. Plans that read the old rows still can.
        """
        if not self.exists(table):
            self.append(table, df)
            return
        if self.partition_columns(table):
            raise ValueError(f"{table}: only partitions of a partitioned table are replaced")
        version = f"{self.path(table)}-{uuid.uuid4().hex[:12]}"
        self._ordered(table, df).write.parquet(version)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{version}'")
        self.spark.catalog.refreshTable(self.name(table))

    def put_partitions(self, table: str, df: DataFrame, partition_by: list[str]) -> None:
        """Write partitions that only this call's caller ever writes; doing so again changes nothing."""
        self.create(table, df.schema, partition_by)
        with self._overwriting("dynamic"):
            self._ordered(table, df).write.insertInto(self.name(table), overwrite=True)
        self.spark.catalog.refreshTable(self.name(table))  # a stream's rows are written by a session of its own

    def append(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        self.create(table, df.schema, partition_by)
        self._ordered(table, df).write.insertInto(self.name(table), overwrite=False)

    def read_evolved(self, table: str, schema: StructType) -> DataFrame:
        """Read every partition under the newest schema: columns a partition lacks read as NULL."""
        part = self.partition_columns(table)
        return self.spark.read.schema(schema).parquet(self.path(table)).select(
            *[f.name for f in schema.fields if f.name not in part], *part)
