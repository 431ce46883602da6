"""Packing tokenised documents into as few fixed-length training sequences as possible.

Documents are tokenised where they lie and only the lengths of their pieces
travel.  Pieces are dealt at random to groups of some thousand sequences.
Each group starts from a best-fit packing and improves it by local search:
the emptiest sequence gives documents to other underfull ones, by moving a
document, exchanging one for one, or exchanging one for two.  Every step
makes a fuller sequence fuller, so the sum of squared fills grows until
sequences run empty and disappear.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitkit.llm.shared import read_documents
from orbitkit.llm.token_counts import batch_encoder, read_vocabulary, tokenizer_path
from orbitkit.session import ship_package, store_table

SEQUENCE_TOKENS = 1024
END_ID = 2
#: Sequences that are packed together.
GROUP_SEQUENCES = 4096
#: Emptiest sequences that may fail in a row before a group's search ends.
PATIENCE = 12


def document_pieces(documents: DataFrame, vocabulary: bytes, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every document's tokens, closed by ``end_id``.

    Documents over ``capacity`` tokens are cut so that only their first
    piece is shorter.  A null or empty text is the end token alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, _ = batch_encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = np.array([*encode([text or ""])[0], end_id], dtype="<u4")
                first = (len(ids) - 1) % capacity + 1
                edges = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each item: longest first, each into the fullest bin that still takes it."""
    bins = np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has r tokens left
    n = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            b = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, n
            n += 1
        bins[i] = b
        if room > length:
            open_bins[room - length].append(b)
            rooms |= 1 << (room - length)
    return bins


class Packing:
    """Items in bins of one capacity, improved step by step."""

    def __init__(self, lengths: np.ndarray, bins: np.ndarray, capacity: int):
        self.lengths, self.bins, self.capacity = lengths, bins, capacity
        self.room = capacity - np.bincount(bins, lengths).astype(np.int64)
        # Only underfull bins can take part.
        self.loose = np.flatnonzero(self.room[bins] > 0)

    def put(self, item: int, to: int) -> None:
        self.room[self.bins[item]] += self.lengths[item]
        self.room[to] -= self.lengths[item]
        self.bins[item] = to

    def step(self, giver: int) -> bool:
        """One improving step that takes tokens from ``giver``; False if there is none."""
        own = self.loose[self.bins[self.loose] == giver]
        others = self.loose[self.bins[self.loose] != giver]
        if not len(others):
            return False
        length, where = self.lengths[others], self.bins[others]
        room = self.room[where]
        best = (0, None)
        for item in own[np.argsort(-self.lengths[own])].tolist():
            x = int(self.lengths[item])
            fits = np.flatnonzero(room >= x)
            if len(fits):
                self.put(item, int(where[fits[np.argmin(room[fits])]]))
                return True
            gain = np.where(length + room >= x, x - length, 0)
            i = int(gain.argmax())
            if gain[i] > best[0]:
                best = (int(gain[i]), (item, [int(others[i])]))
        order = np.argsort(where, kind="stable")
        apart = 0
        # Neighbours in a bin's list come first; only if they give no step do pairs further apart.
        while best[0] < 8 and (best[1] is None or not apart):
            apart += 1
            left, right = order[:-apart], order[apart:]
            together = where[left] == where[right]
            left, right = left[together], right[together]
            if not len(left):
                break
            pair = length[left] + length[right]
            for item in own.tolist():
                x = int(self.lengths[item])
                gain = np.where(pair + room[left] >= x, x - pair, 0)
                i = int(gain.argmax())
                if gain[i] > best[0]:
                    best = (int(gain[i]), (item, [int(others[left[i]]), int(others[right[i]])]))
        if best[1] is None:
            return False
        item, back = best[1]
        taker = int(self.bins[back[0]])
        for other in back:
            self.put(other, giver)
        self.put(item, taker)
        return True

    def improve(self) -> np.ndarray:
        """Empty bins one after another, the emptiest first, until none gives way or the least number is reached."""
        least = -(-int(self.lengths.sum()) // self.capacity)
        stuck: set[int] = set()
        while int((self.room < self.capacity).sum()) > least and len(stuck) < PATIENCE:
            candidates = np.where(self.room < self.capacity, self.room, -1)
            candidates[list(stuck)] = -1
            giver = int(candidates.argmax())
            if candidates[giver] <= 0:
                break
            while self.room[giver] < self.capacity and self.step(giver):
                pass
            if self.room[giver] < self.capacity:
                stuck.add(giver)
            self.loose = np.flatnonzero((self.room[self.bins] > 0) & (self.lengths < self.capacity))
        return self.bins


def pack_group(capacity: int):
    """A function that gives the pieces of one group their sequence and offset."""

    def pack(group: pa.Table) -> pa.Table:
        order = np.lexsort([group[c].fill_null(-1).to_numpy() for c in ("ids_crc32", "piece", "doc_id")])
        group = group.take(order)
        lengths = group["length"].to_numpy()
        bins = Packing(lengths, best_fit(lengths, capacity), capacity).improve()
        by_bin = np.argsort(bins, kind="stable")
        before = np.cumsum(lengths[by_bin]) - lengths[by_bin]
        first = np.searchsorted(bins[by_bin], bins[by_bin])
        offset = np.empty_like(before)
        offset[by_bin] = before - before[first]
        sequence = (group["pack_group"].to_numpy().astype(np.int64) << 32) + bins
        return group.drop(["pack_group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return pack


def pack_documents(documents: DataFrame, vocabulary: bytes, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document's tokens: one row per piece with its sequence and offset.

    Needs doc_id and text.  Repeated rows are packed as often as they occur.
    """
    pieces = store_table(document_pieces(documents, vocabulary, capacity), "pieces")
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    groups = -(-tokens // (GROUP_SEQUENCES * capacity)) or 1
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).cast("int"))
    kind = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return dealt.groupBy("pack_group").applyInArrow(pack_group(capacity), kind)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    ship_package(spark)
    return pack_documents(read_documents(spark, data_dir), read_vocabulary(tokenizer_path()))
