"""Exact inner-product search that rules out most vectors by segment statistics.

A vector is cut into segments. The means and deviations of two vectors' segments bound
their distance from below, and so their inner product from above. Few long segments rule
out most vectors, more and shorter ones most of the rest; the inner product is computed
for those that remain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayloom.llm.common import map_batches

LEVELS = (4, 16)  # segments, coarse to fine
VECTOR_BLOCK = 2048
QUERY_BLOCK = 1024


def segment_features(x: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations of each row's segments.

    |a - b|^2 is at least the squared distance of two rows' features, which have the length
    of the vectors; their inner product is therefore at most that of their features.
    """
    segments = min(segments, x.shape[1])
    starts = np.arange(segments) * x.shape[1] // segments
    n = np.diff(np.append(starts, x.shape[1]))
    mean = np.add.reduceat(x, starts, 1) / n
    rest = np.add.reduceat((x - np.repeat(mean, n, 1)) ** 2, starts, 1)
    return np.hstack([mean * np.sqrt(n), np.sqrt(rest)])


def block_top(queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, vector_rows: np.ndarray, vector_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact top k of one block of vectors for each query: query, vector (both by place) and score.

    A query's own row is left out; of equal scores the smaller id wins.
    """
    q, x = queries.astype(np.float64), vectors.astype(np.float64)
    slack = 1e-9 * (1 + np.linalg.norm(q, axis=1).max() * np.linalg.norm(x, axis=1).max())
    bound = segment_features(q, LEVELS[0]) @ segment_features(x, LEVELS[0]).T + slack
    own = query_rows[:, None] == vector_rows[None, :]
    bound[own] = -np.inf
    m = min(k, len(x))
    # The k-th best of any k exact scores is a score that the result must reach.
    first = np.argpartition(-bound, m - 1, 1)[:, :m]
    reached = np.einsum("qd,qkd->qk", q, x[first])
    reached[np.take_along_axis(own, first, 1)] = -np.inf
    least = reached.min(1) if m == k else np.full(len(q), -np.inf)
    i, j = np.nonzero((bound >= least[:, None]) & ~own)
    out = []
    fine_q, fine_x = segment_features(q, LEVELS[1]), segment_features(x, LEVELS[1])
    for at in range(0, len(i), 1 << 18):
        a, b = i[at : at + (1 << 18)], j[at : at + (1 << 18)]
        left = np.einsum("nd,nd->n", fine_q[a], fine_x[b]) + slack >= least[a]
        a, b = a[left], b[left]
        score = np.einsum("nd,nd->n", queries[a], vectors[b])
        left = score >= least[a]
        out.append((a[left], b[left], score[left]))
    a, b, score = (np.concatenate(c) for c in zip(*out, strict=True)) if out else (i, j, i)
    order = np.lexsort((vector_rows[b], vector_ids[b], -score, a))
    a, b, score = a[order], b[order], score[order]
    rank = np.arange(len(a)) - np.searchsorted(a, a)
    return a[rank < k], b[rank < k], score[rank < k]


def integer_vectors(vectors: DataFrame, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Vectors as floor(scale * x): id, row (a number of its own for each row) and v.

    Vectors that are NULL, empty, or hold a NULL or non-finite component are left out.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"), F.col(vector_col))
    return rows.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite).select("id", "row", whole.alias("v"))


def _blocks(rows: DataFrame, name: str, size: int, n: int) -> DataFrame:
    """Rows of equal vector length gathered in blocks of about `size` rows."""
    block = F.pmod(F.xxhash64("row"), F.lit(max(1, -(-n // size)))).cast("int")
    return rows.groupBy(F.size("v").alias("dim"), block.alias(f"{name}_block")).agg(F.collect_list(F.struct("id", "row", "v")).alias(name))


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k largest inner products of every query row with all other rows of its length.

    Takes the rows of `integer_vectors`; is_query chooses among them by `id`. Returns
    query_id, rank (from 1), vec_id and score; fewer rows where there are fewer vectors. Ties
    go to the smaller id. Each block of queries meets each block of vectors in its own task.
    """
    vectors = vectors.checkpoint()  # row numbers stay the same wherever they are read again
    queries = vectors.where(is_query)
    n, m = vectors.count(), queries.count()
    asked = _blocks(queries, "queries", QUERY_BLOCK, m)
    numbers = F.explode(F.sequence(F.lit(0), F.lit(max(1, -(-m // QUERY_BLOCK)) - 1))).alias("queries_block")
    held = _blocks(vectors, "vectors", VECTOR_BLOCK, n).select("dim", "vectors", "vectors_block", numbers)
    pairs = held.join(asked, ["dim", "queries_block"]).repartition("dim", "queries_block", "vectors_block").select("queries", "vectors")

    def start():
        def columns(cell: pa.ListScalar) -> tuple[np.ndarray, ...]:
            items = cell.values
            ids, rows = (items.field(c).to_numpy(zero_copy_only=False) for c in ("id", "row"))
            return ids, rows, items.field("v").flatten().to_numpy().reshape(len(items), -1)

        def step(batch: pa.RecordBatch) -> dict:
            out = []
            for asked, held in zip(batch.column("queries"), batch.column("vectors"), strict=True):
                (q_ids, q_rows, q), (x_ids, x_rows, x) = columns(asked), columns(held)
                a, b, score = block_top(q, q_rows, x, x_rows, x_ids, k)
                out.append((q_ids[a], q_rows[a], x_ids[b], x_rows[b], score))
            return dict(zip(("query_id", "query_row", "vec_id", "vec_row", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True))

        return step

    found = map_batches(pairs, start, "query_id long, query_row long, vec_id long, vec_row long, score long")
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "vec_row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
