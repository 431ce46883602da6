"""Token counts and packed pieces against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orbitkit.llm import sequence_packing, token_counts

ODD = ["", " ", "  a", "a  b \n c\n\n d ", "it's they'll I'M", "<|endoftext|>", "a<|endoftext|> b", "日本語のテキスト", "é ﷺ ​ x", "  a", "😀😀 12345 ١٢٣", "a\x1cb \x1d c\x00", "x" * 5000, " " * 200_000 + "x", "\r\n\t\v\f."]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    letters = "abcdeé ß'  \n\t.,!1²ⅷज़ñ中　\u0085"
    made = ["".join(rng.choices(letters, k=rng.choice([3, 60, 900]))) for _ in range(250)]
    made += [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(n)) for n in (50, 700, 20_000)]
    return [None, *ODD, *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts(docs, texts, name, monkeypatch):
    monkeypatch.setattr(token_counts, "BATCH_CHARS", 500)
    path = token_counts.tokenizer_path(name)
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        wanted = [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]
    else:
        import sentencepiece

        wanted = [len(x) for x in sentencepiece.SentencePieceProcessor(model_file=path).encode([t or "" for t in texts])]
    assert [r.n for r in docs.select("doc_id", token_counts.token_count(F.col("text"), path).alias("n")).orderBy("doc_id").collect()] == wanted


def test_long_texts_are_cut_at_words(texts):
    text = texts[-1]
    parts = list(token_counts.parts(text, 1000))
    assert "".join(parts) == text and len(parts) > 50 and all(p[0] == " " for p in parts[1:])


def test_packed_pieces(docs, texts):
    path = token_counts.tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    found = sequence_packing.pack_documents(docs, token_counts.read_vocabulary(path)).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in found:
        pieces[r.doc_id][r.piece] = r
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(range(len(texts)))
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        at = 0
        for k in range(len(pieces[i])):
            r = pieces[i][k]
            assert (r.start, r.ids_crc32) == (at, zlib.crc32(ids[at : at + r.length].tobytes()))
            assert r.length == 1024 or k == 0
            at += r.length
        assert at == len(ids)
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1 + -(-sum(r.length for r in found) // 1024)


def test_local_search_improves_best_fit():
    rng = np.random.default_rng(8)
    for low, high in ((1, 100), (20, 60), (34, 52)):
        lengths = rng.integers(low, high, 900)
        start = sequence_packing.best_fit(lengths, 100)
        bins = sequence_packing.Packing(lengths, start.copy(), 100).improve()
        assert np.bincount(bins, lengths).max() <= 100
        assert len(np.unique(bins)) <= len(np.unique(start))


def test_exchange_for_items_that_are_not_neighbours():
    """Only the first and third item of the second bin together can be exchanged for the 7."""
    packing = sequence_packing.Packing(np.array([7, 2, 5, 4]), np.array([0, 1, 1, 1]), 12)
    assert packing.step(0)
    assert packing.room.tolist() == [6, 0]


def test_empty_table(docs):
    assert sequence_packing.pack_documents(docs.limit(0), token_counts.read_vocabulary(token_counts.tokenizer_path())).count() == 0
