"""Periodic runs of words: stretches that repeat one phrase over and over.

The words of a text become numbers, and Re-Pair turns them into a grammar:
the most frequent pair of neighbours is replaced by a new symbol until no
pair occurs twice.  Every run crosses the boundary between the two halves of
some symbol, so runs are looked for around these boundaries only, once for
each symbol, and then copied to all places where the symbol stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitkit.llm.shared import text_bytes
from orbitkit.session import ship_package

#: A run repeats its period at least this often and has at least so many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6
#: Pairs of a boundary and a period that are compared at a time.
CHUNK = 1 << 20

RUNS_TYPE = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


class Symbol(NamedTuple):
    """A grammar symbol: its first place in the text, where its halves meet, and the starts of all its places."""

    start: int
    middle: int
    end: int
    places: list[int]


def stretches(found: np.ndarray) -> np.ndarray:
    """(first, last + 1) of every stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]]).astype(np.int8)))
    return edges.reshape(-1, 2)


def repetitive_parts(ids: np.ndarray) -> list[tuple[int, int]]:
    """(first, last + 1) of the parts of a text that can hold a run.

    In a run, every pair of neighbours stands again one period away, and a
    period is at most a quarter of the run.  Parts shrink until all their
    pairs recur that close.
    """
    if len(ids) < LEAST_WORDS:
        return []
    pairs = ids[:-1] * (int(ids.max()) + 1) + ids[1:]
    order = np.argsort(pairs, kind="stable")
    gap = np.where(pairs[order[1:]] == pairs[order[:-1]], np.diff(order), len(ids))
    nearest = np.full(len(pairs), len(ids))
    nearest[order[1:]] = gap
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gap)
    kept = nearest <= len(ids) // LEAST_REPEATS
    while True:
        parts = stretches(kept)
        words = parts[:, 1] - parts[:, 0] + 1
        parts, words = parts[words >= LEAST_WORDS], words[words >= LEAST_WORDS]
        if not len(parts):
            return []
        inside = np.repeat(words // LEAST_REPEATS, words - 1)
        at = np.repeat(parts[:, 0] - np.concatenate([[0], np.cumsum(words - 1)[:-1]]), words - 1) + np.arange(len(inside))
        closer = np.zeros(len(pairs), bool)
        closer[at] = nearest[at] <= inside
        if closer.sum() == len(at):
            return [(int(first), int(last) + 1) for first, last in parts]
        kept = closer


def pair_grammar(ids: list[int]) -> list[Symbol]:
    """Re-Pair over a sequence: all symbols, of which the last stands for the whole.

    Among equally frequent pairs the oldest goes first, which keeps the
    grammar shallow.  Symbols that are left in the end are joined two by two.
    """
    n = len(ids)
    symbol, after, before, ends = list(ids), list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
    places: dict[tuple[int, int], set[int]] = {}
    for i in range(n - 1):
        places.setdefault((ids[i], ids[i + 1]), set()).add(i)
    age = {pair: k for k, pair in enumerate(places)}
    heap = [(-len(found), age[pair], pair) for pair, found in places.items() if len(found) > 1]
    heapify(heap)
    symbols, new = [], max(ids) + 1
    while heap:
        count, _, pair = heappop(heap)
        found = places.get(pair, ())
        if len(found) != -count:
            if len(found) > 1:
                heappush(heap, (-len(found), age[pair], pair))
            continue
        del places[pair]
        replaced, halves, touched = [], [], {}
        for i in sorted(found):
            j = after[i]
            if symbol[i] != pair[0] or j == n or symbol[j] != pair[1]:
                continue  # overlaps the pair before it
            h, k = before[i], after[j]
            if h >= 0:
                places.get((symbol[h], pair[0]), set()).discard(h)
                places.setdefault((symbol[h], new), set()).add(h)
                touched[symbol[h], new] = None
            if k < n:
                places.get((pair[1], symbol[k]), set()).discard(j)
                places.setdefault((new, symbol[k]), set()).add(i)
                touched[new, symbol[k]] = None
                before[k] = i
            symbol[i], symbol[j], after[i], ends[i] = new, -1, k, ends[j]
            replaced.append(i)
            halves.append(j)
        if replaced:
            symbols.append(Symbol(replaced[0], halves[0], ends[replaced[0]], replaced))
        for other in touched:
            age.setdefault(other, len(age))
            if len(places.get(other, ())) > 1:
                heappush(heap, (-len(places[other]), age[other], other))
        new += 1
    left, at = [], 0
    while at < n:
        left.append((at, ends[at]))
        at = after[at]
    while len(left) > 1:
        joined = [(a[0], b[1]) for a, b in zip(left[::2], left[1::2])]
        symbols += [Symbol(a[0], b[0], b[1], [a[0]]) for a, b in zip(left[::2], left[1::2])]
        left = joined + left[len(joined) * 2 :]
    return symbols


class EqualBlocks:
    """Lengths of equal stretches of a sequence, by names for all blocks of 1, 2, 4, ... members."""

    def __init__(self, ids: np.ndarray):
        self.names = [np.unique(ids, return_inverse=True)[1].astype(np.int64)]
        while 1 << len(self.names) <= len(ids):
            half = 1 << (len(self.names) - 1)
            pairs = self.names[-1][:-half] * len(ids) + self.names[-1][half:]
            self.names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int64))

    def equal(self, i: np.ndarray, j: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """Members from i and j on (``step`` 1) or up to them (-1) that are equal, at most ``most``."""
        length = np.zeros(len(i), np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            size, names = 1 << k, self.names[k]
            while True:
                fits = length + size <= most
                a, b = (x + length if step > 0 else x - length - size + 1 for x in (i, j))
                same = fits & (names[np.where(fits, a, 0)] == names[np.where(fits, b, 0)])
                length += np.where(same, size, 0)
                if k < len(self.names) - 1 or not same.any():
                    break
        return length


def boundary_runs(blocks: EqualBlocks, symbols: list[Symbol]) -> Iterator[tuple[np.ndarray, ...]]:
    """(symbol, start, end, period) of the runs that cross the middle of a symbol and lie inside its first place."""
    low, middle, high = (np.array([s[k] for s in symbols], np.int64) for k in range(3))
    periods = (high - low) // LEAST_REPEATS
    upto = np.cumsum(periods)
    first = 0
    while first < len(symbols):
        last = max(first + 1, int(np.searchsorted(upto, upto[first] - periods[first] + CHUNK, "right")))
        owner = np.repeat(np.arange(first, last), periods[first:last])
        period = np.arange(len(owner)) - np.repeat(upto[first:last] - periods[first:last] - upto[first] + periods[first], periods[first:last]) + 1
        # A run with four periods holds the word before the boundary or the one a period before it, and its repeat.
        for i in (middle[owner] - period, middle[owner] - 1):
            names = blocks.names[0]
            inside = (i >= low[owner]) & (i + period < high[owner])
            inside &= names[np.where(inside, i, 0)] == names[np.where(inside, i + period, 0)]
            s, at, q = owner[inside], i[inside], period[inside]
            start = at - blocks.equal(at, at + q, at - low[s] + 1, -1) + 1
            end = at + q + blocks.equal(at, at + q, high[s] - at - q, 1)
            enough = np.flatnonzero(end - start >= np.maximum(LEAST_WORDS, LEAST_REPEATS * q))
            # An interval also repeats by multiples of its period; the first of each is the smallest.
            enough = enough[np.lexsort([q[enough], end[enough], start[enough], s[enough]])]
            same = (np.diff(s[enough]) == 0) & (np.diff(start[enough]) == 0) & (np.diff(end[enough]) == 0)
            enough = enough[np.concatenate([[True], ~same])] if len(enough) else enough
            yield s[enough], start[enough], end[enough], q[enough]
        first = last


def part_runs(ids: np.ndarray) -> np.ndarray:
    """(start, end, period) of all runs of a sequence, by its grammar."""
    symbols = pair_grammar(ids.tolist())
    found = [np.zeros((0, 3), np.int64)]
    for owner, start, end, period in boundary_runs(EqualBlocks(ids), symbols):
        for s, a, b, q in zip(owner.tolist(), start.tolist(), end.tolist(), period.tolist()):
            moves = np.array(symbols[s].places) - symbols[s].start
            found.append(np.stack([a + moves, b + moves, np.full(len(moves), q)], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    # A symbol sees only its own part of a longer run; the longest interval of each period is the run.
    runs = runs[np.lexsort([-runs[:, 1], runs[:, 0], runs[:, 2]])]
    reach = runs[:, 1] + runs[:, 2] * (len(ids) + 1)
    whole = np.ones(len(runs), bool)
    whole[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    runs = runs[whole]
    # The same interval with a multiple of its period is no run of its own.
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    again = np.zeros(len(runs), bool)
    again[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    return runs[~again]


def find_runs(ids: np.ndarray) -> np.ndarray:
    """(start, length, period) of the periodic runs of a sequence of numbers, by start and period.

    A run is as long as its smallest period holds, with at least four
    periods and six members.
    """
    found = [np.zeros((0, 3), np.int64)]
    for first, last in repetitive_parts(ids):
        found.append(part_runs(ids[first:last]) + [first, first, 0])
    runs = np.concatenate(found)
    runs[:, 1] -= runs[:, 0]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces; of every run only the first period stays."""
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])


def runs_of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        runs, collapsed = [], []
        for text in text_bytes(texts):
            words = text.split()
            numbers: dict[bytes, int] = {}
            ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
            found = find_runs(ids)
            runs.append([{"start": s, "length": n, "period": q} for s, n, q in found.tolist()])
            collapsed.append(without_repeats(words, found))
        run = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
        columns = [pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.binary()).cast(pa.string())]
        yield pa.StructArray.from_arrays(columns, ["runs", "collapsed"])


def word_runs(text: Column) -> Column:
    """Struct of ``runs`` (start, length and period in words) and the ``collapsed`` text, its runs cut to one period.

    Words are separated by ASCII white space.  A null or blank text has no
    runs and an empty collapsed text.  Whole texts are searched, however long.
    """
    return F.arrow_udf(runs_of_texts, RUNS_TYPE).asNondeterministic()(text)


def document_runs(documents: DataFrame) -> DataFrame:
    """Per document: its number of runs, the run with most repeats, and digests of all runs and of the collapsed text.

    The run with most repeats is the one of greatest length / period; ties
    go to the smallest start, then period.  Without runs its columns are
    null.  Repeated rows give repeated results.
    """
    ship_package(documents.sparkSession)
    found = documents.select("doc_id", word_runs(F.col("text")).alias("found")).select("doc_id", "found.*")

    def better(best: Column, run: Column) -> Column:
        # Lengths times periods are exact; a quotient could tie by rounding.
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    best = F.aggregate("runs", F.get("runs", F.lit(0)), better)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col("best")[name].alias(name) for name in ("start", "length", "period")],
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
