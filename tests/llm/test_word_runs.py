"""Periodic runs of words against a search over all periods.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from orbitkit.llm.word_runs import document_runs, find_runs, pair_grammar, word_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q - start), q)
            i += 1
    return sorted((start, length, q) for (start, length), q in found.items())


def repetitive(rng: random.Random, words: int) -> list[int]:
    made = []
    while len(made) < words:
        phrase = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randint(1, 8))]
        made += phrase * rng.choice([1, 1, 3, 4, 6]) + phrase[: rng.randint(0, len(phrase))]
    return made


def test_runs_of_numbers():
    rng = random.Random(13)
    for _ in range(1500):
        words = repetitive(rng, rng.randint(0, 80))
        assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == all_runs(words)


def test_grammar_covers_its_places():
    rng = random.Random(14)
    words = repetitive(rng, 400)
    symbols = pair_grammar(words)
    assert (symbols[-1].start, symbols[-1].end) == (0, len(words))
    for s in symbols:
        assert all(words[p : p + s.end - s.start] == words[s.start : s.end] for p in s.places)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_documents(spark):
    rng = random.Random(15)
    texts = [None, "", " \n", "a", "la " * 5, "la " * 6, "no\x0bno\tno no no no", "é ß " * 9 + "é", "x y z " * 40_000]
    texts += [" ".join(map(str, repetitive(rng, 150))) for _ in range(30)]
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = {r.doc_id: r for r in document_runs(documents).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 120_000, 3)] if i == 8 else all_runs(words)
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert found[i][1:] == (
            len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            digest("".join(f"{a},{n},{q}\n" for a, n, q in runs)),
            digest(" ".join(w for k, w in enumerate(words) if k not in dropped)),
        )
    assert document_runs(documents.limit(0)).collect() == []


def test_collapsed_text(spark):
    text = spark.createDataFrame([("so we go on and on and on and on and on home",)], "text string")
    found = text.select(word_runs(F.col("text")).alias("found")).select("found.*").first()
    assert found.collapsed == "so we go on and home"
    assert [tuple(r) for r in found.runs] == [(3, 9, 2)]
