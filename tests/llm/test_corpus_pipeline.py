"""The stages in order, on the stored documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from orbitkit.llm.shared import read_documents


def test_stages(spark, sf0001):
    documents = read_documents(spark, sf0001)
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = corpus_pipeline.store_table(stage(spark, documents, sf0001), "test")
        assert documents.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        counts.append((documents.count(), documents.select("doc_id").distinct().count()))
    assert counts[0][0] > counts[1][0] > counts[2][0] > 0
    assert all(n == ids for n, ids in counts[:3]) and counts[3][0] >= counts[3][1]
    packed = corpus_pipeline.pack_sequences(spark, documents, sf0001)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 1024
    assert packed.where("piece = 0").count() == counts[3][0]


def test_odd_rows(spark):
    """Rows made up for the test: missing and repeated ids, missing texts, languages and sources, an extra column."""
    text = " ".join(f"word{i} and{i}" for i in range(60)) + "."
    rows = [(1, text, "en", "s", 9, 0), (1, text, "en", "s", 9, 0), (None, text, None, None, None, 1), (2, None, "de", "s", 0, 2), (3, "", None, "t", 0, 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, report int")
    for _, stage in corpus_pipeline.STAGES[:3]:
        documents = corpus_pipeline.store_table(stage(spark, documents, ""), "test")
    assert sorted(((r.doc_id, r.lang) for r in documents.collect()), key=repr) == [(1, "en"), (None, "en")]
    for _, stage in corpus_pipeline.STAGES[3:]:
        documents = corpus_pipeline.store_table(stage(spark, documents, ""), "test")
    assert {r.doc_id for r in documents.collect()} <= {1, None}


def test_near_copies_are_dropped(spark):
    """Texts made up for the test: they share 81% of their five-word shingles, but only 84% of those of four words."""
    words = [f"w{i}" for i in range(98)]
    near = [*words[:30], "new", *words[31:70], "other", *words[71:]]
    documents = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(near)), (3, "something else")], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_similar(spark, documents, "").collect()) == [1, 3]


def test_no_language_to_learn(spark):
    """Without any ``lang``, only texts without letters are dropped."""
    documents = spark.createDataFrame([(1, "some words", None), (2, None, None), (3, "12 - 7", None)], "doc_id long, text string, lang string")
    found = corpus_pipeline.identify_languages(spark, documents, "").collect()
    assert [(r.doc_id, r.lang) for r in found] == [(1, "und")]


def test_different_texts_of_one_id_stay(spark):
    """Texts made up for the test: an id is shared by a copy of another document and by a text of its own."""
    one, other = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "ab")
    documents = spark.createDataFrame([(3, one), (5, one), (5, other), (5, other), (8, "short"), (8, "brief")], "doc_id long, text string")
    kept = {tuple(r) for r in corpus_pipeline.drop_similar(spark, documents, "").collect()}
    assert {text for _, text in kept} == {one, other, "short", "brief"} and (3, one) in kept
