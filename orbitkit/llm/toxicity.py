"""Toxicity scores from a convolutional classifier over hashed word embeddings.

Words are known by a 64-bit hash.  Hashes that several training texts hold
get an embedding of their own; all others share one, so a rare
word never borrows the meaning of another.  Scores are shifted by a threshold
that is calibrated for each language, so 0.5 is the decision for all of them.
The language comes from the words of the text itself.

All labelled texts count, whole.  Spark counts their words and deals the texts
out to tasks.  In each round every task goes on training the shared net on its
own texts, and the mean of the nets starts the next round.  Every fourth text
is kept for the thresholds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitkit.llm.shared import in_fold, read_documents, text_bytes, word_hashes
from orbitkit.llm.text_cnn import TextCnn
from orbitkit.session import ship_package, shuffles_freed, store_table

#: Words of the training texts that one task learns from, about.
TASK_WORDS = 4_000_000
#: Times that the nets of all tasks are brought together.
ROUNDS = 3
#: Steps that small training sets get at least, by being read more often.
LEAST_STEPS = 400
#: Training texts that must hold a word before it gets its own embedding.
LEAST_TEXTS = 2
#: Words with their own embedding, at most: those in the largest shares of toxic and other training texts.
MOST_WORDS = 20_000
#: Texts of each label that a language needs for a threshold of its own.
LEAST_CALIBRATION_TEXTS = 8
#: Labels that are sent to every task, at most, so that texts stay where they are; with more, texts and labels are shuffled.
MOST_SENT_LABELS = 2_000_000
#: Tokens scored together.
BLOCK = 1 << 15
WIDTHS = (1, 2, 3)
RATE = 0.003

#: ASCII punctuation ends a word like a space does.
PUNCTUATION = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)


class ToxicityModel:
    def __init__(self, words: np.ndarray, net: TextCnn, votes: np.ndarray, thresholds: np.ndarray):
        self.words, self.net, self.votes, self.thresholds = words, net, votes, thresholds

    def ids(self, text: bytes) -> np.ndarray:
        """Embedding row of every word: 1 and up for known words, 0 for others, closed by the padding row."""
        return word_ids(self.words, text)


def word_ids(words: np.ndarray, text: bytes) -> np.ndarray:
    return embedding_rows(words, word_hashes(text.translate(PUNCTUATION)))


def embedding_rows(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    known = np.where(words[place] == hashes, place + 1, 0)
    return np.append(known, [len(words) + 1] * (max(WIDTHS) - 1 + (len(known) == 0)))


def margin(model: ToxicityModel, tables: list[np.ndarray], ids: np.ndarray) -> float:
    """How much likelier the net finds label 1 than label 0, as a difference of logarithms, over a whole text."""
    overlap = max(WIDTHS) - 1
    pooled = [model.net.pooled(tables, ids[i : i + BLOCK + overlap][None]) for i in range(0, max(1, len(ids) - overlap), BLOCK)]
    score = model.net.classify(np.max(pooled, axis=0))[0]
    return float(score[1] - score[0])


def language_of(model: ToxicityModel, ids: np.ndarray) -> int:
    return int(model.votes[ids].sum(axis=0).argmax()) if len(ids) < 4096 else int((np.bincount(ids, minlength=len(model.votes)) @ model.votes).argmax())


def best_threshold(margins: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The cut with the best F1, in the middle of the gap that it falls into; margins come with their numbers of texts."""
    order = np.argsort(-margins, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.cumsum((toxic + clean)[order]) + toxic.sum())
    cut = int(f1.argmax())
    below = margins[order[cut + 1]] if cut + 1 < len(order) else margins[order[cut]] - 2
    return float((margins[order[cut]] + below) / 2)


def lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """NumPy arrays as one Arrow column."""
    flat = np.concatenate(rows) if rows else np.empty(0, np.int64)
    return pa.LargeListArray.from_arrays(pa.array(np.cumsum([0] + [len(r) for r in rows]), pa.int64()), pa.array(flat, kind)).cast(pa.list_(kind))


def hashed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [word_hashes(text.translate(PUNCTUATION)).view(np.int64) for text in text_bytes(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["key"], batch["toxic"], batch["lang"], lists(words, pa.int64())], ["key", "toxic", "lang", "words"])


def coded_texts(words: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that replaces the hashes of each text by embedding rows, a quarter of their size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [embedding_rows(words, np.asarray(w.values).view(np.uint64)).astype(np.int16) for w in batch["words"]]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["toxic"], lists(ids, pa.int16())], ["key", "toxic", "ids"])

    return run


def rows_of(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.asarray(ids.values).astype(np.int64) for ids in column]


def training_batches(ids: list[np.ndarray]) -> list[list[int]]:
    """Texts of similar length together, at most 64 and about ``BLOCK`` tokens."""
    batches, batch = [], []
    for i in sorted(range(len(ids)), key=lambda i: len(ids[i])):
        if batch and (len(batch) == 64 or (len(batch) + 1) * len(ids[i]) > BLOCK):
            batches.append(batch)
            batch = []
        batch.append(i)
    return [*batches, batch]


def trained_part(net: TextCnn, importance: np.ndarray, seed: int, passes: int) -> Callable[[pa.Table], pa.Table]:
    """A function that trains the net on the texts of one task and returns its values with their weights.

    An embedding weighs as much as the number of texts here that hold its word, all else as much as the number of texts.
    """

    def train(texts: pa.Table) -> pa.Table:
        texts = texts.sort_by("key")
        ids = rows_of(texts["ids"])
        toxic = texts["toxic"].to_numpy()
        part = texts["part"][0].as_py()
        batches = training_batches(ids)
        rng = np.random.default_rng([seed, part])

        def steps():
            for _ in range(max(passes, -(-LEAST_STEPS // (ROUNDS * len(batches))))):
                for k in rng.permutation(len(batches)):
                    chosen = batches[k]
                    padded = np.full((len(chosen), max(len(ids[i]) for i in chosen)), len(net.embedding) - 1)
                    for row, i in enumerate(chosen):
                        padded[row, : len(ids[i])] = ids[i]
                    yield padded, toxic[chosen]

        net.fit(steps(), RATE, one_sided=True, importance=importance)
        holding = np.bincount(np.concatenate([np.unique(row) for row in ids]), minlength=len(net.embedding))
        weights = [np.broadcast_to(holding[:, None], net.embedding.shape), *[np.full(p.shape, len(ids)) for p in net.parameters()[1:]]]
        weights = np.concatenate([w.ravel() for w in weights]).astype(np.float64)
        values = np.concatenate([p.ravel() for p in net.parameters()]) * weights
        return pa.table({"part": pa.array([part], pa.int64()), "weights": [weights.tobytes()], "sums": [values.tobytes()]})

    return train


def added_up(parts: pa.Table) -> pa.Table:
    """Sum of the trained values of several tasks, and of their weights."""
    parts = parts.sort_by("part")
    total = {c: [sum(np.frombuffer(v.as_py()) for v in parts[c]).tobytes()] for c in ("weights", "sums")}
    return pa.table({"part": parts["part"][:1], **total})


def train_round(texts: DataFrame, net: TextCnn, importance: np.ndarray, seed: int, passes: int) -> None:
    """Train ``net`` on all texts: each task from the same start, then the weighted mean."""
    kind = "part long, weights binary, sums binary"
    trained = texts.groupBy("part").applyInArrow(trained_part(net, importance, seed, passes), kind)
    # Tasks are added up in 16 groups first, so the number of nets that come here doesn't grow with the texts.
    sums = trained.groupBy(F.col("part") % 16).applyInArrow(added_up, kind).toArrow()
    total = added_up(sums)
    weights, values = (np.frombuffer(total[c][0].as_py()) for c in ("weights", "sums"))
    start = 0
    for p in net.parameters():
        w, v = (x[start : start + p.size].reshape(p.shape) for x in (weights, values))
        p[...] = np.where(w > 0, v / np.maximum(w, 1), p)
        start += p.size


def calibrate(model: ToxicityModel, texts: DataFrame) -> None:
    """Set the threshold of each language from the margins of ``texts``, counted in steps of a thousandth."""

    def margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.net.tables()
        for batch in batches:
            ids = rows_of(batch["ids"])
            found = [round(1000 * max(-50.0, min(50.0, margin(model, tables, row)))) for row in ids]
            spoken = [language_of(model, row) for row in ids]
            yield pa.RecordBatch.from_arrays([pa.array(spoken, pa.int32()), pa.array(found, pa.int32()), batch["toxic"]], ["spoken", "margin", "toxic"])

    counted = texts.select("toxic", "ids").mapInArrow(margins, "spoken int, margin int, toxic int").groupBy("spoken", "margin")
    found = counted.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).orderBy("spoken", "margin").toPandas()
    everything = found.groupby("margin", as_index=False)[["toxic", "clean"]].sum()

    def cut(rows) -> float:
        return best_threshold(rows["margin"].to_numpy() / 1000, rows["toxic"].to_numpy(), rows["clean"].to_numpy())

    if min(everything["toxic"].sum(), everything["clean"].sum()) > 0:
        model.thresholds[:] = cut(everything)
    for lang, rows in found.groupby("spoken"):
        if min(rows["toxic"].sum(), rows["clean"].sum()) >= LEAST_CALIBRATION_TEXTS:
            model.thresholds[lang] = cut(rows)


def train_toxicity_model(sample: DataFrame, seed: int = 0, passes: int = 2) -> ToxicityModel | None:
    """Fit on all rows of :func:`training_sample`.  One label alone gives no model."""
    with shuffles_freed(sample.sparkSession):
        texts = store_table(sample.mapInArrow(hashed_texts, "key long, toxic int, lang string, words array<long>"), "labelled")
        sizes = texts.groupBy("lang", "toxic").agg(F.count("*").alias("texts"), F.sum(F.size("words")).alias("words")).collect()
        of_label = np.array([sum(r["texts"] for r in sizes if r["toxic"] == label) for label in (0, 1)])
        if not of_label.all():
            return None
        languages = sorted({r["lang"] for r in sizes})
        words, counts = common_words(texts, of_label, languages)

        by_language = np.ones((len(words) + 2, len(languages)))
        by_language[1:-1] += counts.sum(axis=2)
        votes = np.log(by_language / by_language.sum(axis=0))
        votes[[0, -1]] = 0
        # The first value of an embedding starts as the word's log odds between the labels, so that
        # training begins from words that many texts of one label share, not from chance pairs.
        with_word = np.ones((len(words) + 2, 2)) / 2
        with_word[1:-1] += counts.sum(axis=1)
        odds = np.log(with_word / (of_label + 1)) @ [-1, 1]
        odds[[0, -1]] = 0
        net = TextCnn(len(words) + 2, 8, WIDTHS, 8, 2, seed)
        net.embedding *= 0.03
        net.embedding[:, 0] = odds
        np.abs(net.output, out=net.output)

        parts = math.ceil(sum(r["words"] for r in sizes) / TASK_WORDS) or 1
        is_held = F.pmod("key", F.lit(4)) == 0
        coded = store_table(texts.select("key", "toxic", "words").mapInArrow(coded_texts(words), "key long, toxic int, ids array<short>"), "coded")
        fitted = coded.where(~is_held).select("key", "toxic", "ids", F.pmod(F.xxhash64("key"), F.lit(parts)).alias("part"))
        if not fitted.isEmpty():
            for number in range(ROUNDS):
                train_round(fitted, net, of_label.sum() / (2 * of_label), seed + number, passes)
        model = ToxicityModel(words, net, votes, np.zeros(len(languages)))
        calibrate(model, coded.where(is_held))
    return model


def common_words(texts: DataFrame, of_label: np.ndarray, languages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the words that get an embedding, and how many texts of each language and label hold them."""
    held = texts.select("lang", "toxic", F.explode(F.array_distinct("words")).alias("word"))
    counted = held.groupBy("word", "lang").agg(F.sum(1 - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic"))
    by_word = counted.groupBy("word").agg(
        F.sum(F.col("clean") + F.col("toxic")).alias("texts"),
        (F.sum("clean") / int(of_label[0]) + F.sum("toxic") / int(of_label[1])).alias("share"),
        F.collect_list(F.struct("lang", "clean", "toxic")).alias("counts"),
    )
    rows = by_word.where(F.col("texts") >= LEAST_TEXTS).orderBy(F.desc("share"), "word").limit(MOST_WORDS).select("word", "counts").collect()
    if not rows:
        return np.zeros(1, np.uint64), np.zeros((1, len(languages), 2))
    words = np.array([r["word"] for r in rows], np.int64).view(np.uint64)
    counts = np.zeros((len(rows), len(languages), 2))
    place = {lang: i for i, lang in enumerate(languages)}
    for i, row in enumerate(rows):
        for lang, clean, toxic in row["counts"]:
            counts[i, place[lang]] = clean, toxic
    order = np.argsort(words)
    return words[order], counts[order]


def training_sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every labelled text, whole, with ``toxic``, ``lang`` and a key that tells rows apart."""
    labels = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    if labels.count() <= MOST_SENT_LABELS:
        labels = F.broadcast(labels)
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"))
    return texts.join(labels, "doc_id").select(F.xxhash64("doc_id", "text").alias("key"), "toxic", "lang", "text")


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """Score from 0 to 1 of each text; 0.5 and above means toxic.  Without a model, and for texts without words, it is 0."""
    if model is None:
        return F.lit(0.0)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = model.net.tables()
        for texts in batches:
            found = []
            for text in text_bytes(texts):
                ids = model.ids(text)
                shifted = margin(model, tables, ids) - model.thresholds[language_of(model, ids)]
                found.append(1 / (1 + np.exp(-np.clip(shifted, -50, 50))) if ids[0] <= len(model.words) else 0.0)
            yield pa.array(found, pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from labels outside the held-out fifth."""
    ship_package(spark)
    documents = read_documents(spark, data_dir)
    held_out = in_fold(F.col("doc_id"), 5, 0)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    model = train_toxicity_model(training_sample(documents, labels))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
