"""Text scores from an interpolated modified Kneser-Ney model of word triples.

Tasks count the triples of their own texts, then the counts of one hash range
meet in one task, which writes them as sorted arrays.  Pairs count by how many
distinct triples they end, and words by how many distinct pairs they end, so
each order is gathered from the files of the next higher one.  Keys that share
their first words are neighbours, so the sums of a context are read from its
range.  Scoring tasks map those files into memory, so all workers of a machine
share one copy and only the pages that are read take up memory.

The folder of ``spark.checkpoint.dir`` must be mounted on every worker, since
files can only be mapped from a file system.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitkit.llm.shared import in_fold, mixed, read_documents, text_bytes, word_hashes
from orbitkit.session import shared_dir, ship_package, shuffles_freed, store_table

#: Stand for the end of a text, which is a token, and for what precedes its first word.
END, START = np.uint64(1), np.uint64(2)
#: Tokens counted together before counts leave a task, and scored together.
BLOCK_TOKENS = 2_000_000
SCORED_TOKENS = 500_000
#: Text bytes for each file of counts.
FILE_BYTES = 16 << 20

#: Count files that one worker keeps mapped; the one that was used longest ago makes room.
MOST_MAPPED = 10_000

HALF = np.uint64(32)
#: Low bits of a triple's key, which tell its last word.  The others come from its first two words, so triples that
#: begin alike are neighbours.
LAST_BITS = np.uint64(24)
ROWS = "kind string, file int, high binary, low binary, last binary, n binary, summary array<long>"
SCHEMA = pa.schema([("kind", pa.string()), ("file", pa.int32()), *[(c, pa.binary()) for c in ("high", "low", "last", "n")], ("summary", pa.list_(pa.int64()))])


def tokens(text: bytes) -> np.ndarray:
    """Keys of the words of a text, closed by the end token."""
    return mixed(np.append(word_hashes(text), END))


def pair_keys(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Key of each token with the one before it in its text: half of the bits of either word's key.

    ``ends`` are the places after each text.
    """
    before = np.append(mixed(START), words[:-1])
    before[ends[:-1]] = mixed(START)
    return (before >> HALF << HALF) | (words >> HALF)


def contexts_of(pairs: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Key of the two words before each token; a text is preceded by two starts."""
    start = (mixed(START) >> HALF << HALF) | (mixed(START) >> HALF)
    before = np.append(start, pairs[:-1])
    before[ends[:-1]] = start
    return before


def triple_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    context = mixed(contexts)
    return (context >> LAST_BITS << LAST_BITS) | (mixed(context ^ mixed(words >> HALF)) >> (np.uint64(64) - LAST_BITS))


def summed(keys: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts; without counts, each key counts once."""
    if n is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, n = keys[order], n[order]
    if not len(keys):
        return keys, np.empty(0, np.int64)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.diff(np.append(first, len(keys))) if n is None else np.add.reduceat(n, first)


def summed_triples(contexts: np.ndarray, words: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Keys of distinct triples in order, with their contexts, last words and summed counts."""
    keys = triple_keys(contexts, words)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    total = np.diff(np.append(first, len(keys))) if n is None else np.add.reduceat(n[order], first) if len(first) else n
    return keys[first], contexts[order[first]], words[order[first]], total


def file_slices(keys: np.ndarray, n_files: int) -> Iterator[tuple[int, int, int]]:
    """(file, start, end) of sorted keys, for files that get any.  Files are equal ranges of the first 32 bits."""
    starts = np.array([-(-(f << 32) // n_files) for f in range(1, n_files)], np.uint64) << HALF
    edges = [0, *np.searchsorted(keys, starts).tolist(), len(keys)]
    return ((f, a, b) for f, (a, b) in enumerate(zip(edges, edges[1:])) if a < b)


def squeezed(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, after their length."""
    raw = values.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unsqueezed(column: pa.ChunkedArray, dtype: str) -> list[np.ndarray]:
    return [np.frombuffer(pa.decompress(b[8:], int.from_bytes(b[:8], "little"), "zstd", asbytes=True), dtype) for b in column.to_pylist()]


def pack(kind: str, keys: np.ndarray, n: np.ndarray, n_files: int, contexts: np.ndarray | None = None, words: np.ndarray | None = None) -> pa.RecordBatch:
    """Sorted counts as one row per file.  Triples travel as contexts and words.

    What occurs once comes first and travels without its count.
    """
    sent = keys if contexts is None else contexts
    last = np.empty(0, np.uint64) if words is None else words >> HALF
    rows = []
    for file, a, b in file_slices(keys, n_files):
        order = a + np.lexsort([sent[a:b], n[a:b] > 1])
        own = sent[order]
        parts = (own >> HALF, own & np.uint64(2**32 - 1), last[order] if len(last) else last)
        counts = n[order]
        rows.append([kind, file, *[squeezed(x.astype("<u4")) for x in parts], squeezed(counts[counts > 1].astype("<u8")), None])
    return pa.RecordBatch.from_pylist([dict(zip(SCHEMA.names, r, strict=True)) for r in rows], schema=SCHEMA)


def unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sent keys, last words and counts of packed rows."""
    high, low, last = (np.concatenate([np.empty(0, "<u4"), *unsqueezed(rows[c], "<u4")]).astype(np.uint64) for c in ("high", "low", "last"))
    n = np.ones(len(high), np.int64)
    end = 0
    for size, counts in zip(map(len, unsqueezed(rows["high"], "<u4")), unsqueezed(rows["n"], "<u8"), strict=True):
        end += size
        n[end - len(counts) : end] = counts
    return (high << HALF) | low, last << HALF, n


def summary_row(kind: str, file: int, n: np.ndarray) -> pa.RecordBatch:
    """The sum of counts, their number, and how many of them are 1, 2, 3 and 4."""
    summary = [int(n.sum()), len(n), *np.bincount(np.minimum(n, 5), minlength=6)[1:5].tolist()]
    return pa.RecordBatch.from_pylist([{"kind": kind, "file": file, "summary": summary}], schema=SCHEMA)


def count_ngrams(texts: DataFrame, n_files: int) -> DataFrame:
    """Packed counts of the words and the triples that each task has read."""

    def counted(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        words = np.concatenate(parts)
        ends = np.cumsum([len(p) for p in parts])
        yield pack("word", *summed(words), n_files)
        keys, contexts, last, n = summed_triples(contexts_of(pair_keys(words, ends), ends), words)
        yield pack("triple", keys, n, n_files, contexts, last)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for text in text_bytes(batch["text"]):
                parts.append(tokens(text))
                size += len(parts[-1])
                if size >= BLOCK_TOKENS:
                    yield from counted(parts)
                    parts, size = [], 0
        if parts:
            yield from counted(parts)

    return texts.select("text").mapInArrow(count, ROWS)


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array so that readers see all of it or none, also if two attempts of a task run at once."""
    part = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with open(part, "wb") as f:
        np.save(f, array)
    os.replace(part, f"{folder}/{name}.npy")


def save_counts(folder: str, name: str, keys: np.ndarray, n: np.ndarray) -> None:
    """Write sorted keys as one array: those that occur once, twice and more often, then running sums of the last ones' counts."""
    parts = [keys[n == 1], keys[n == 2], keys[n > 2]]
    sums = np.append(0, np.cumsum(n[n > 2]))
    save(folder, name, np.concatenate([np.array([len(p) for p in parts], np.uint64), *parts, sums.astype(np.uint64)]))


def of_kind(rows: pa.Table, kind: str) -> pa.Table:
    return rows.filter(pc.equal(rows["kind"], kind))


def write_triples(folder: str, n_files: int) -> Callable[[pa.Table], pa.Table]:
    """Write one file of words and one of triples; returned is how many triples each pair ends."""

    def write(rows: pa.Table) -> pa.Table:
        file = rows["file"][0].as_py()
        found, _, n_words = unpack(of_kind(rows, "word"))
        words, n_words = summed(found, n_words)
        save_counts(folder, f"word-{file}", words, n_words)
        keys, contexts, last, n = summed_triples(*unpack(of_kind(rows, "triple")))
        save_counts(folder, f"triple-{file}", keys, n)
        pairs = pack("pair", *summed((contexts << HALF) | (last >> HALF)), n_files)
        return pa.Table.from_batches([pairs, summary_row("word", file, n_words), summary_row("triple", file, n)])

    return write


def write_pairs(folder: str, n_files: int) -> Callable[[pa.Table], pa.Table]:
    """Write one file of pairs; returned is how many pairs each word ends."""

    def write(rows: pa.Table) -> pa.Table:
        file = rows["file"][0].as_py()
        found, _, n = unpack(of_kind(rows, "pair"))
        keys, n = summed(found, n)
        save_counts(folder, f"pair-{file}", keys, n)
        return pa.Table.from_batches([pack("second", *summed(keys << HALF), n_files), summary_row("pair", file, n), *summaries(rows)])

    return write


def write_seconds(folder: str) -> Callable[[pa.Table], pa.Table]:
    """Write one file that tells in how many pairs each word comes second."""

    def write(rows: pa.Table) -> pa.Table:
        file = rows["file"][0].as_py()
        found, _, n = unpack(of_kind(rows, "second"))
        keys, n = summed(found, n)
        save_counts(folder, f"second-{file}", keys, n)
        return pa.Table.from_batches([summary_row("second", file, n), *summaries(rows)])

    return write


def summaries(rows: pa.Table) -> list[pa.RecordBatch]:
    return rows.filter(pc.is_valid(rows["summary"])).select(SCHEMA.names).cast(SCHEMA).to_batches()


def discounts(frequency: np.ndarray) -> np.ndarray:
    """What counts of 0, 1, 2 and more lose, given how many n-grams occur once to four times."""
    n = np.maximum(np.asarray(frequency, dtype=float), 1)
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0] + [i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3)], [0, 0.05, 0.1, 0.15], [0, 0.95, 1.9, 2.85])


class NgramModel:
    """Where the count files are, and the totals and discounts of the whole corpus."""

    def __init__(self, folder: str, n_files: int, totals: dict[str, list[int]]):
        self.folder, self.n_files = folder, n_files
        self.tokens, self.words = totals["word"][:2]
        self.pairs, self.second_frequency = totals["second"][0], totals["second"][1:4]
        self.discounts = {kind: discounts(totals[kind][2:]) for kind in ("second", "pair", "triple")}

    def load(self, kind: str, file: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Keys that occur once, twice and more often, and the running sums of the last, mapped into memory."""
        whole = np.asarray(np.load(f"{self.folder}/{kind}-{file}.npy", mmap_mode="r"))
        ends = 3 + np.cumsum(whole[:3].astype(np.int64))
        return [whole[a:b] for a, b in zip([3, *ends], ends)], whole[ends[2] :].view(np.int64)


def train_ngram_model(texts: DataFrame) -> NgramModel:
    """Count all words, pairs and triples of the column ``text``; null and empty texts consist of the end token."""
    spark = texts.sparkSession
    ship_package(spark)
    folder = shared_dir(spark, "ngrams").removeprefix("file:")
    if "://" in folder:
        raise ValueError(f"the n-gram model needs a mounted folder in spark.checkpoint.dir, not {folder}")
    os.makedirs(folder)
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_files = 1 + n_bytes // FILE_BYTES
    blanks = spark.range(n_files).select(F.lit("blank"), F.col("id").cast("int"), *[F.lit(None)] * 5)  # every file exists, even without rows
    # The triples' shuffle is several times as large as the text, and nothing reads it once their files are written.
    with shuffles_freed(spark):
        rows = count_ngrams(texts, n_files)
        for write in (write_triples(folder, n_files), write_pairs(folder, n_files), write_seconds(folder)):
            rows = store_table(rows.union(blanks).groupBy("file").applyInArrow(write, ROWS), "ngram-counts")
        totals = rows.groupBy("kind").agg(F.array(*[F.sum(F.col("summary")[i]) for i in range(6)]).alias("totals"))
        return NgramModel(folder, n_files, {r.kind: r.totals for r in totals.collect()})


Files = Callable[[str, int], tuple[list[np.ndarray], np.ndarray]]


def counts_of(load: Files, n_files: int, kind: str, wanted: np.ndarray) -> np.ndarray:
    """Counts of sorted ``wanted`` keys; 0 where a key is absent."""
    found = np.zeros(len(wanted), np.int64)
    for file, a, b in file_slices(wanted, n_files):
        sections, sums = load(kind, file)
        for n, keys in enumerate(sections, 1):
            if len(keys):
                place = np.minimum(np.searchsorted(keys, wanted[a:b]), len(keys) - 1)
                hit = np.flatnonzero(keys[place] == wanted[a:b])
                found[a + hit] = n if n < 3 else sums[place[hit] + 1] - sums[place[hit]]
    return found


def context_sums(load: Files, n_files: int, kind: str, contexts: np.ndarray, bits: np.uint64) -> np.ndarray:
    """For each of the sorted contexts, over the keys that differ from it in the last ``bits`` only: the sum of counts, and how many are 1, 2 and more."""
    found = np.zeros((4, len(contexts)), np.int64)
    for file, a, b in file_slices(contexts, n_files):
        sections, sums = load(kind, file)
        for n, keys in enumerate(sections, 1):
            start = np.searchsorted(keys, contexts[a:b])
            end = np.searchsorted(keys, contexts[a:b] | ((np.uint64(1) << bits) - np.uint64(1)), side="right")
            found[n, a:b] = end - start
            found[0, a:b] += n * (end - start) if n < 3 else sums[end] - sums[start]
    return found


def interpolated(n: np.ndarray, context: np.ndarray, taken: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Chance of n-grams from their counts, the sums of their contexts and the chance by one word less."""
    own = np.maximum(n - taken[np.minimum(n, 3)], 0) + (taken[1:] @ context[1:]) * lower
    return np.where(context[0] > 0, own / np.maximum(context[0], 1), lower)


def score_block(model: NgramModel, load: Files, parts: list[np.ndarray]) -> np.ndarray:
    """Per text: tokens, known tokens, add-one score and Kneser-Ney score, as rows of one array."""
    lengths = np.array([len(p) for p in parts])
    ends = np.cumsum(lengths)
    words = np.concatenate(parts)
    distinct, word_of = np.unique(words, return_inverse=True)
    count = counts_of(load, model.n_files, "word", distinct)
    second = counts_of(load, model.n_files, "second", distinct >> HALF << HALF)
    taken = model.discounts["second"]
    n_seconds, once, twice = model.second_frequency
    free = np.array([once, twice, n_seconds - once - twice]) @ taken[1:]
    lower = (np.maximum(second - taken[np.minimum(second, 3)], 0) + free / (model.words + 1)) / max(model.pairs, 1) if model.tokens else np.ones(len(distinct))

    def next_order(kind: str, keys: np.ndarray, bits: np.uint64, chance: np.ndarray) -> np.ndarray:
        keys, place = np.unique(keys, return_inverse=True)
        contexts, context_of = np.unique(keys >> bits << bits, return_inverse=True)
        n = counts_of(load, model.n_files, kind, keys)
        sums = context_sums(load, model.n_files, kind, contexts, bits)
        return interpolated(n[place], sums[:, context_of[place]], model.discounts[kind], chance)

    pairs = pair_keys(words, ends)
    chance = next_order("pair", pairs, HALF, lower[word_of])
    chance = next_order("triple", triple_keys(contexts_of(pairs, ends), words), LAST_BITS, chance)
    known = count[word_of]
    starts = ends - lengths
    values = (known > 0, np.log10((known + 1) / (model.tokens + model.words + 1)), np.log10(chance))
    return np.array([lengths, *[np.add.reduceat(v.astype(float), starts) for v in values]])


def text_score(text: Column, model: NgramModel) -> Column:
    """struct(n_tokens, n_known, base_score, score) of each text, the end token included; null counts as empty."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        load = lru_cache(MOST_MAPPED)(model.load)
        for texts in batches:
            found, parts, size = [], [], 0
            for text in text_bytes(texts):
                parts.append(tokens(text))
                size += len(parts[-1])
                if size >= SCORED_TOKENS:
                    found.append(score_block(model, load, parts))
                    parts, size = [], 0
            if parts:
                found.append(score_block(model, load, parts))
            n, known, base, own = np.concatenate([np.empty((4, 0)), *found], axis=1)
            columns = [pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(own)]
            yield pa.StructArray.from_arrays(columns, ["n_tokens", "n_known", "base_score", "score"])

    return F.arrow_udf(score, "struct<n_tokens long, n_known long, base_score double, score double>").asNondeterministic()(text)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under a model that never saw the held-out seventh."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(F.col("doc_id"), 7, 2)
    model = train_ngram_model(documents.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), text_score(F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", "found.n_tokens", "found.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "found.base_score", "found.score")
