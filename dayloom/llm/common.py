"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS = 1000


def release_memory() -> None:
    """Give back to the system what this process has freed; Spark keeps Python processes for later tasks."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def releasing(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The same task, which gives back its memory when it ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return run


def map_batches(df: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], dict | None]], schema: str) -> DataFrame:
    """Apply a function to every Arrow batch inside Spark's tasks.

    `start` runs once in each task and returns the function, so that a task can
    load a model or keep a cache. The function returns columns by name, or None. It gets
    few rows at a time, which bounds the memory that its results take.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                if (columns := step(batch.slice(at, ROWS))) is not None:
                    yield pa.RecordBatch.from_pydict(columns)

    return df.mapInArrow(releasing(run), schema)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column, joined, and the offsets of its rows.

    Row i is data[offsets[i]:offsets[i + 1]]; a NULL row is empty.
    """
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about `size` bytes of text each, and at least one row."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def rolling_hash(data: np.ndarray, width: int, dtype: type = np.uint64) -> np.ndarray:
    """A polynomial hash of the `width` bytes that start at each position.

    The last width - 1 positions have no full window and are left out.
    """
    if len(data) < width:
        return np.zeros(0, dtype)
    factor = 0x9E3779B97F4A7C15 if dtype is np.uint64 else 0x9E3779B1
    size = 2 ** (64 if dtype is np.uint64 else 32)
    table = np.random.default_rng(7).integers(1, size, 256, dtype=dtype)
    power, span = table[data], 1  # power[i]: hash of the `span` bytes from i
    out, done = None, 0
    while True:
        if width & span:
            if out is None:
                out, done = power, span
            else:
                n = len(data) - done - span + 1
                out = out[:n] + power[done : done + n] * dtype(pow(factor, done, size))
                done += span
        if done == width:
            return out
        n = len(power) - span
        power = power[:n] + power[span:] * dtype(pow(factor, span, size))
        span *= 2


def number_rows(df: DataFrame, *order: str | Column) -> DataFrame:
    """The rows, stored, with their number n in the given order, from 0.

    Equal rows are numbered in any order. Spark sorts by ranges, so a value that very many
    rows share is spread over tasks. Only the size of each sorted range is broadcast.
    """
    placed = df.orderBy(*order, F.monotonically_increasing_id()).withColumn("n", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("n", 33)  # the high bits hold the range, the low ones the place in it
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    ahead = F.coalesce(F.sum("size").over(Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    before = sizes.select("part", ahead.alias("before"))
    numbered = placed.join(F.broadcast(before), part == F.col("part"))
    return numbered.select(*df.columns, (F.col("before") + F.col("n").bitwiseAND((1 << 33) - 1)).alias("n"))
