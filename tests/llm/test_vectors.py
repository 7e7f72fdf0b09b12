"""Top products against all products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dayloom.llm import vectors as V


def brute(rows, k):
    ints = [(i, n, [math.floor(256 * float(np.float32(x))) for x in v]) for n, (i, v) in enumerate(rows) if v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, n, v in ints:
        if i is not None and i % 50 == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j) for j, m, w in ints if m != n and len(w) == len(v))
            out += [(i, r, j, -s) for r, (s, j) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(2048, 1024), (37, 3)])
def test_equals_all_products(spark, monkeypatch, blocks):
    monkeypatch.setattr(V, "VECTOR_BLOCK", blocks[0])
    monkeypatch.setattr(V, "QUERY_BLOCK", blocks[1])
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, 1, 19).astype(np.float32).tolist()) for i in range(400)]
    rows += [(400 + i, [0.25] * 19) for i in range(60)]  # one very common vector: ties
    rows += [(500, None), (550, []), (600, [1.0, None]), (650, [math.inf] * 19), (700, [math.nan] * 19), (750, [1.0, 2.0]), (751, [1.0, 1.0]), (50, rows[50][1])]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<float>, row long, id long")
    got = V.top_products(V.integer_vectors(table), F.col("id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == brute(rows, 5)


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert V.top_products(V.integer_vectors(table), F.col("id") % 50 == 0).count() == 0


def test_features_bound_products():
    rng = np.random.default_rng(4)
    a, b = rng.normal(0, 3, (50, 21)), rng.normal(1, 2, (60, 21))
    exact = a @ b.T
    last = None
    for segments in (1, 4, 16, 21, 99):
        bound = V.segment_features(a, segments) @ V.segment_features(b, segments).T
        assert (bound >= exact - 1e-9).all()
        assert last is None or bound.mean() <= last
        last = bound.mean()
