"""Targets against step-by-step resharing, and taken words against targets."""

from __future__ import annotations

from collections import defaultdict

import pytest

from orbitkit.llm.source_mix import mix_sources

#: Words per document, made up for the test: one source holds most words, one next to none, one only empty texts.
SOURCES = {"b": [40] * 60, "a": [300, 5, 9] * 40, None: [10] * 30, "c": [3], "é": [0, 0], "z": [7, 1000, 20, 1, 1] * 5}


def wanted(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, open_, rest = {}, set(names), float(sum(sizes.values()))
    while open_:
        share = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s for s in open_ if share[s] > 3 * sizes[s]}
        target |= {s: 3.0 * sizes[s] for s in above} if above else share
        rest -= sum(3 * sizes[s] for s in above)
        open_ = open_ - above if above else set()
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rows, n = [], 0
    for source, sizes in SOURCES.items():
        for size in sizes:
            rows.append((n, " ".join(f"w{n}x{i}" for i in range(size)) if size else None, source, "clash"))
            n += 1
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key string")


def test_targets_and_takes(docs):
    source_of = {r.doc_id: r.source for r in docs.collect()}
    found = mix_sources(docs).collect()
    assert len(found) == len(source_of) and {r.doc_id for r in found} == set(source_of)
    target = wanted({s: sum(x) for s, x in SOURCES.items()})
    taken = defaultdict(int)
    for r in found:
        s = source_of[r.doc_id]
        assert r.target == pytest.approx(target[s]) and r.source_size == sum(SOURCES[s])
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
        taken[s] += r.taken
    for s, words in taken.items():
        assert abs(words - target[s]) <= max(SOURCES[s]) / 2 + 1e-6


def test_reruns_agree(docs):
    a, b = ({r.doc_id: r.taken for r in mix_sources(d).collect()} for d in (docs, docs.repartition(7)))
    assert a == b


def test_repeated_rows_and_empty_table(spark, docs):
    assert mix_sources(docs.limit(0)).count() == 0
    twice = docs.union(docs)
    assert mix_sources(twice).count() == twice.count()
