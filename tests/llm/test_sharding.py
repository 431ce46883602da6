"""Shards hold every record once, in equal counts and gapless random order."""

from __future__ import annotations

from collections import defaultdict

import pytest

from orbitkit.llm import sharding


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, None if i % 50 == 0 else "" if i % 50 == 1 else f"text {i % 7} " * (i % 90), "x", i) for i in range(1000)]
    rows += [(5, "repeated row", "x", 0)] * 20 + [(None, "no id", None, 1), (2000, "long " * 50_000, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, bucket string, slot long")


def test_shards(docs, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 20_000)
    found = sharding.write_shards(docs, 24, seed=3).collect()
    assert sorted((repr(r.doc_id), repr(r.text), repr(r.bucket)) for r in found) == sorted((repr(r.doc_id), repr(r.text), repr(r.bucket)) for r in docs.collect())
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(24))
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    order = [r.doc_id for r in sorted(found, key=lambda r: (r.shard, r.slot)) if r.doc_id is not None]
    rises = sum(a < b for a, b in zip(order, order[1:]))
    assert 0.4 < rises / len(order) < 0.6
    again = {(r.doc_id, r.text): (r.shard, r.slot) for r in sharding.write_shards(docs.repartition(5), 24, seed=3).collect() if r.text != "repeated row"}
    assert again == {(r.doc_id, r.text): (r.shard, r.slot) for r in found if r.text != "repeated row"}


def test_small_and_empty(docs):
    assert sharding.write_shards(docs.limit(0)).count() == 0
    assert sorted((r.shard, r.slot) for r in sharding.write_shards(docs.limit(3), 2).collect()) == [(0, 0), (0, 1), (1, 0)]
