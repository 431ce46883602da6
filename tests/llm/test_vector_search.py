"""Nearest vectors against comparing all pairs, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orbitkit.llm import vector_search

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + 0.6 * rng.normal(size=16)).astype(np.float32).tolist()) for i in range(3000)]
    rows += [(i, rows[7][1]) for i in range(3000, 3900)]  # one very common vector
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [NAN] + [1.0] * 15, [INF] + [1.0] * 15, [1.0] * 3]
    return rows, rows + [(4000 + 10 * i, v) for i, v in enumerate(odd)] + [(None, rows[0][1])]


def brute(rows, query, k=5):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=np.float64)
    q = x[ids == query][0]
    score = (x * q).sum(axis=1) / np.sqrt((x * x).sum(axis=1)) / np.sqrt((q * q).sum())
    return [(int(ids[i]), float(score[i])) for i in np.lexsort([ids, -score]) if ids[i] != query][:k]


def test_recall_and_scores(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 60)
    monkeypatch.setattr(vector_search, "GROUP_ROWS", 150)
    good, rows = vectors
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, leaf int")
    found = {}
    for r in vector_search.nearest_vectors(table, F.col("vec_id") % 10 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == {i for i, _ in good if i % 10 == 0}
    hits = 0
    for query, ranks in found.items():
        assert sorted(ranks) == [1, 2, 3, 4, 5]
        wanted = dict(brute(good, query))
        hits += len(wanted.keys() & {i for i, _ in ranks.values()})
        assert all(s == pytest.approx(wanted[i], abs=1e-12) for i, s in ranks.values() if i in wanted)
    assert hits / (5 * len(found)) >= 0.95
    assert [i for i, _ in (found[3500][r] for r in range(1, 6))] == [7, 3000, 3001, 3002, 3003]


def test_small_leaves_give_whole_answers(spark, vectors, monkeypatch):
    """With one visit a query, leaves of a few vectors do not hold five neighbours."""
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 2)
    monkeypatch.setattr(vector_search, "calibrated_visits", lambda *_: 1)
    table = spark.createDataFrame(vectors[0][:300], "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 10 == 0).groupBy("query_id").count().collect()
    assert [r["count"] for r in found] == [5] * 30


def test_few_rows(spark, vectors):
    table = spark.createDataFrame(vectors[0][:3], "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in found) == [1, 2]
    assert vector_search.nearest_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0
