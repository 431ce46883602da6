"""Language identification with a byte-level convolutional network.

Every text is cut into windows of ``WINDOW`` bytes, each window is
classified from its bytes alone, and the class probabilities are averaged
over all windows of the text, so texts of any length are read whole in
bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitkit.llm.shared import in_fold, read_documents
from orbitkit.llm.text_cnn import TextCnn, softmax
from orbitkit.session import ship_package

#: Bytes in a window.
WINDOW = 192
#: Training texts taken from each language, about.
TEXTS_PER_LANGUAGE = 1000
#: Characters of a training text that reach the driver; scoring always reads whole texts.
TRAINING_CHARS = 800
#: Windows scored together: small enough for the responses to stay in cache.
BLOCK = 64
#: Byte value that stands for "past the end of the text".
PAD = 256
UNDETERMINED = "und"


class LanguageModel:
    """A trained network and the languages that it tells apart."""

    def __init__(self, languages: list[str], net: TextCnn | None):
        self.languages = languages
        self.net = net


def windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """(windows, WINDOW) byte values from ``data``, padded beyond each end."""
    at = starts[:, None] + np.arange(WINDOW)
    inside = at < ends[:, None]
    return np.where(inside, data[np.minimum(at, len(data) - 1)], PAD).astype(np.int16)


def train_language_model(labelled: DataFrame, seed: int = 0, epochs: int = 5) -> LanguageModel:
    """Fit the network on a bounded sample of rows (doc_id, text, lang) with both values present.

    The sample holds about ``TEXTS_PER_LANGUAGE`` texts of each language,
    chosen by a hash of the id, and at most ``TRAINING_CHARS`` characters
    of each, taken from a place that the hash decides.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], None)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, TEXTS_PER_LANGUAGE / n))])
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    room = F.greatest(F.length("text") - TRAINING_CHARS, F.lit(0)) + 1
    place = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), room).cast("int") + 1
    sample = rows.where(chance < share[F.col("lang")]).select("lang", F.substring(F.col("text"), place, F.lit(TRAINING_CHARS)).alias("part"))
    found = sorted((r["lang"], r["part"].encode()) for r in sample.collect() if r["part"].strip())
    languages = sorted({lang for lang, _ in found})
    if len(languages) < 2:
        return LanguageModel(languages, None)
    ids, target = [], []
    for lang, part in found:
        starts = np.arange(0, max(1, len(part) - WINDOW // 2), WINDOW)
        ids.append(windows(np.frombuffer(part, np.uint8), starts, np.full(len(starts), len(part))))
        target += [languages.index(lang)] * len(starts)
    ids, target = np.concatenate(ids), np.array(target)
    net = TextCnn(PAD + 1, 8, (2, 3, 4), 12, len(languages), seed)
    rng = np.random.default_rng(seed)

    def batches():
        for _ in range(epochs):
            order = rng.permutation(len(ids))
            for i in range(0, len(order), 128):
                batch = ids[order[i : i + 128]].copy()
                short = rng.random(len(batch)) < 0.3  # texts may be a few words long
                batch[short] = np.where(np.arange(WINDOW) < rng.integers(12, WINDOW, short.sum())[:, None], batch[short], PAD)
                yield batch, target[order[i : i + 128]]

    net.fit(batches(), 0.004)
    return LanguageModel(languages, net)


def text_probabilities(model: LanguageModel, tables: list[np.ndarray], texts: pa.Array) -> np.ndarray:
    """Mean class probabilities over all windows of each text."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    data = data if len(data) else np.zeros(1, np.uint8)
    begins, ends = offsets[:-1], offsets[1:]
    counts = np.maximum(1, -(-(ends - begins) // WINDOW))
    owner = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = begins[owner] + nth * WINDOW
    # The last window of a longer text reaches back so that it is full.
    starts = np.maximum(np.minimum(starts, ends[owner] - WINDOW), begins[owner])
    total = np.zeros((len(texts), len(model.languages)))
    for i in range(0, len(owner), BLOCK):
        ids = windows(data, starts[i : i + BLOCK], ends[owner[i : i + BLOCK]])
        np.add.at(total, owner[i : i + BLOCK], softmax(model.net.classify(model.net.pooled(tables, ids))))
    return total / counts[:, None]


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """struct(lang, score): the likeliest learned language and its mean probability.

    A null text, or one without a letter, is ``und`` with score 0.  Text
    in a language that was not learned gets the nearest learned one.
    """
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model.net is None:
        known = F.struct(F.lit(model.languages[0]).alias("lang"), F.lit(1.0).alias("score"))
    else:

        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tables = model.net.tables()
            names = pa.array(model.languages)
            for texts in batches:
                chance = text_probabilities(model, tables, texts.fill_null(""))
                best = chance.argmax(axis=1)
                score = np.minimum(chance[np.arange(len(best)), best], 1.0)
                yield pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score)], ["lang", "score"])

        known = F.arrow_udf(classify, "struct<lang string, score double>").asNondeterministic()(text)
    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), known).otherwise(none)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from a model that never saw the held-out quarter."""
    ship_package(spark)
    documents = read_documents(spark, data_dir)
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = train_language_model(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), predicted_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
