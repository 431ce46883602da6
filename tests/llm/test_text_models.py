"""Trained classifiers on held-out texts, and odd texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from orbitkit.llm import language_id, toxicity
from orbitkit.llm.text_cnn import TextCnn

#: Made-up languages and a made-up insult for each, so that tests depend on no real wording.
SYLLABLES = {"aa": "ba be ko ru mi ta".split(), "bb": "schö ung keit lich pf tz".split(), "cc": "ção nho lha ê ux que".split()}
INSULT = {"aa": "grumbok", "bb": "pfutzlich", "cc": "xarnuvi"}


def made_up(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    found = []
    for i in range(900):
        lang = rng.choice(list(SYLLABLES))
        words = made_up(rng, lang, rng.choice([6, 40, 300])).split()
        toxic = int(rng.random() < 0.4)
        for _ in range(toxic * rng.randint(1, 3)):
            words.insert(rng.randrange(len(words) + 1), rng.choice(["", '"']) + INSULT[lang] + rng.choice(["", "!", ","]))
        found.append((i, " ".join(words), lang, toxic))
    return found


ODD = [None, "", "  ", "12 + 34", "\u0000", "é", "x" * 300_000, "ba be ko " * 60_000]


def test_language(spark, rows):
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs.where("doc_id < 600"))
    assert model.languages == ["aa", "bb", "cc"]
    scored = docs.where("doc_id >= 600").withColumn("found", language_id.predicted_language(F.col("text"), model)).collect()
    assert sum(r.found.lang == r.lang for r in scored) >= 0.98 * len(scored)
    odd = spark.createDataFrame(list(enumerate(ODD)), "n long, text string")
    found = [r.found for r in odd.select("n", language_id.predicted_language(F.col("text"), model).alias("found")).orderBy("n").collect()]
    assert [f.lang == "und" for f in found] == [True] * 5 + [False] * 3
    assert all(0 <= f.score <= 1 for f in found) and found[7].lang == "aa"


def test_few_languages(spark):
    docs = spark.createDataFrame([(1, "ba", "aa"), (2, None, "bb"), (3, "ko", None)], "doc_id long, text string, lang string")
    for table, wanted in ((docs, "aa"), (docs.limit(0), "und")):
        model = language_id.train_language_model(table)
        assert {r.f.lang for r in docs.where("text is not null").select(language_id.predicted_language(F.col("text"), model).alias("f")).collect()} == {wanted}


def test_toxicity(spark, rows):
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows if r[0] < 600] + [(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(toxicity.training_sample(docs, labels))
    scored = docs.where("doc_id >= 600").withColumn("score", toxicity.toxicity_score(F.col("text"), model)).collect()
    assert sum((r.score >= 0.5) == rows[r.doc_id][3] for r in scored) >= 0.97 * len(scored)
    # One insult in the middle of a very long text counts as much as in a short one.
    odd = [*ODD, "ba be ko " * 30_000 + INSULT["aa"] + " ta ru" * 30_000]
    found = [r.s for r in spark.createDataFrame(list(enumerate(odd)), "n long, text string").select("n", toxicity.toxicity_score(F.col("text"), model).alias("s")).orderBy("n").collect()]
    assert all(0 <= s <= 1 for s in found) and max(found[:3]) == 0 and found[8] >= 0.5 > found[7]


def test_toxicity_learns_from_long_texts(spark):
    """Texts count whole: here the made-up insult stands only in texts of more than 20,000 characters, after their first half."""
    rng = random.Random(5)
    docs = [(i, made_up(rng, "aa", 3000) + (f" {INSULT['aa']} " if i % 2 else " ") + made_up(rng, "aa", 1500), "aa") for i in range(60)]
    assert min(len(text) for _, text, _ in docs) > 20_000
    labels = spark.createDataFrame([(i, i % 2) for i, _, _ in docs], "doc_id long, toxic int")
    sample = toxicity.training_sample(spark.createDataFrame(docs, "doc_id long, text string, lang string"), labels)
    model = toxicity.train_toxicity_model(sample)
    found = spark.createDataFrame([(1, "ba ru " + INSULT["aa"]), (2, "ba ru mi")], "n long, text string").orderBy("n")
    clean = found.select(toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()
    assert clean[0].s >= 0.5 > clean[1].s


def test_toxicity_learns_from_all_labelled_texts(spark):
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.lit("ba be ko").alias("text"), F.lit("aa").alias("lang"))
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    assert len(toxicity.training_sample(docs, labels).collect()) == 9000


def test_toxicity_without_labels(spark, rows):
    docs = spark.createDataFrame([r[:3] for r in rows[:5]], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(toxicity.training_sample(docs, labels))
    assert {r.s for r in docs.select(toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()} == {0.0}


def test_few_labels_leave_texts_where_they_are(spark):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.lit("en").alias("lang"))
    labels = spark.range(100).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = toxicity.training_sample(docs, labels)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_lookup_tables_are_contiguous():
    assert all(table.flags.c_contiguous for table in TextCnn(3000, 8, (1, 2, 3), 8, 2).tables())
