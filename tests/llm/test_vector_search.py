"""Vector search against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from supplyscope.llm import vector_search

SCHEMA = "id long, vector array<float>, label int"


def _brute(vectors: dict[int, np.ndarray], query: int, k: int) -> list[int]:
    scores = {i: float(np.cumsum(v * vectors[query])[-1]) for i, v in vectors.items() if i != query}
    return sorted(scores, key=lambda i: (-scores[i], i))[:k]


def test_small_and_odd_tables_are_exact(spark):
    random = np.random.default_rng(3)
    vectors = {i: random.standard_normal(8).astype(np.float32) for i in range(40)}
    vectors[7] = vectors[5].copy()
    vectors[9] = vectors[5].copy()
    rows = [(i, v.tolist(), 0) for i, v in vectors.items()] + [(3, vectors[3].tolist(), 0)]
    odd = [None, [0.0] * 8, [1.0] * 7 + [float("nan")], [1.0] * 7 + [None], [float("inf")] * 8, [1.0, 2.0]]
    rows += [(100 + i, v, 0) for i, v in enumerate(odd)]
    found = vector_search.nearest(spark.createDataFrame(rows, SCHEMA), F.col("id") % 5 == 0, k=6).collect()
    exact = {i: v.astype(float) for i, v in vectors.items()}
    for query in range(0, 40, 5):
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert own == list(enumerate(_brute(exact, query, 6), 1))
    assert {r.query_id for r in found} == set(range(0, 40, 5))
    few = vector_search.nearest(spark.createDataFrame(rows[:3], SCHEMA), F.col("id") == 0, k=6)
    assert few.count() == 2
    assert vector_search.nearest(spark.createDataFrame(rows[-6:], SCHEMA), F.col("id") > 0, k=6).count() == 0


@pytest.mark.parametrize("lengths_differ", [False, True])
def test_recall_with_many_cells(spark, monkeypatch, lengths_differ):
    monkeypatch.setattr(vector_search, "CELL_ROWS", 60)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 500)
    random = np.random.default_rng(5)
    data = random.standard_normal((2000, 16))
    if lengths_differ:
        data *= random.uniform(0.5, 1.5, (2000, 1))
    data[100:400] = data[100]  # one vector holds many rows
    vectors = dict(enumerate(data.astype(np.float32).astype(float)))
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in vectors.items()], SCHEMA)
    found = vector_search.nearest(rows, F.col("id") % 50 == 0, k=10).collect()
    hits = [len({r.vec_id for r in found if r.query_id == q} & set(_brute(vectors, q, 10))) / 10 for q in range(0, 2000, 50)]
    assert np.mean(hits) >= 0.9


def test_isolated_vectors_are_found_among_clustered_ones(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CELL_ROWS", 60)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 700)
    random = np.random.default_rng(6)
    data = np.repeat(random.standard_normal((60, 16)), 50, axis=0) + 0.02 * random.standard_normal((3000, 16))
    data[::100] = random.standard_normal((30, 16))
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    vectors = dict(enumerate(data.astype(np.float32).astype(float)))
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in vectors.items()], SCHEMA)
    found = vector_search.nearest(rows, F.col("id") % 50 == 0, k=10).collect()
    hits = {q: len({r.vec_id for r in found if r.query_id == q} & set(_brute(vectors, q, 10))) / 10 for q in range(0, 3000, 50)}
    assert len(found) == 10 * len(hits)
    for isolated in (True, False):
        assert np.mean([h for q, h in hits.items() if (q % 100 == 0) == isolated]) >= 0.9
