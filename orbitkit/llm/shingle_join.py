"""Similarity join of documents on the Jaccard similarity of their word shingles.

Two texts are linked if their sets of word shingles share at least so many of
every 100 shingles of their union: 85 with four words, unless a caller asks for
other values.  All links count, so classes of linked documents are exact.

- Equal sets share a fingerprint, and one document stands for them.
- A set of n shingles is hashed into a sketch of parity blocks: each shingle
  flips bits in one block only, so the number of blocks in which two sketches
  differ is at most the number of shingles in one set but not in both.  Linked
  sets of one size band differ in at most d shingles, so of more than d blocks
  some are equal (pigeonhole), and an equality join on blocks finds every link.
- Blocks that many sets hold are weak evidence, such as those of a passage that
  many texts quote.  With k blocks, k - d - 1 may be left out; each set leaves out
  its most frequent ones, in an order that is the same for all sets, so of the
  blocks that two linked sets share one is always left.
- Candidates that hang together go to one task, which compares bit sketches
  and then the sets themselves.  A very large cluster is cut into parts and
  every pair of parts is compared in its own task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbitkit.llm.components import connected_components
from orbitkit.llm.shared import mixed, read_documents, text_bytes, word_hashes
from orbitkit.session import ship_package, shuffles_freed, store_table

SHINGLE_WORDS = 4
#: Shingles in common for every 100 in the union of two linked sets.
LEAST_PERCENT = 85
#: Columns that tell sets of shingles apart.
SET = ["n_shingles", "sum_a", "sum_b"]
#: Each size band ends at this multiple of its start.
BAND_RATIO = 1.6
#: More than there are size bands.
BANDS = 64
#: Bits of the sketches that are compared before sets.
SKETCH_BITS = 1024
#: Shingles of one cluster that a single task compares, about.
TASK_SHINGLES = 2_000_000


def shingles(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the shingles of a text; a shorter text is one shingle, one without words has none."""
    words = word_hashes(text)
    width = min(shingle_words, len(words))
    if not width:
        return words
    n = len(words) - width + 1
    joined = np.full(n, width, np.uint64)
    for j in range(width):
        joined = mixed(joined + np.uint64(0x9E3779B97F4A7C15)) ^ words[j : j + n]
    joined = np.sort(mixed(joined))
    return joined[np.append(True, joined[1:] != joined[:-1])]


def most_different(total: int, least_percent: int) -> int:
    """Largest symmetric difference of two linked sets with ``total`` shingles together."""
    return total * (100 - least_percent) // (100 + least_percent)


def largest_partner(n: int, least_percent: int) -> int:
    return n * 100 // least_percent


def size_bands(longest: int, least_percent: int) -> list[int]:
    """Starts of the size bands up to ``longest``; sets below the first one link with equal sets only."""
    start = next(n for n in range(1, 1000) if most_different(n + largest_partner(n, least_percent), least_percent))
    bands = [start]
    while bands[-1] <= longest:
        bands.append(int(bands[-1] * BAND_RATIO) + 1)
    return bands


def block_keys(found: np.ndarray, least_percent: int = LEAST_PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the parity blocks of a set, in its own size band and in the next if partners lie there.

    The second array holds, for each key, ``BANDS`` times the number of blocks
    of that band that the set may leave out, plus the band's number.
    """
    n = len(found)
    largest = largest_partner(n, least_percent)
    bands = size_bands(largest, least_percent)
    own = int(np.searchsorted(bands, n, side="right")) - 1
    differing = most_different(n + largest, least_percent)
    keys, spare = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for band in range(max(own, 0), len(bands) - 1):
        if band > own and largest < bands[band]:
            break
        at_most = most_different(2 * (bands[band + 1] - 1), least_percent)
        n_blocks = at_most + 2 + at_most // 6
        # Hashes are sorted, so blocks that are ranges of hash values are slices.
        edges = np.searchsorted(found, (np.arange(1, n_blocks) * (2**64 / n_blocks)).astype(np.uint64))
        prefix = np.append(np.uint64(0), np.bitwise_xor.accumulate(mixed(found)))
        parity = prefix[np.append(edges, n)] ^ prefix[np.append(0, edges)]
        keys.append(mixed(parity ^ mixed(np.arange(n_blocks, dtype=np.uint64) + np.uint64(band << 40))))
        spare.append(np.full(n_blocks, (n_blocks - differing - 1) * BANDS + band))
    return np.concatenate(keys), np.concatenate(spare)


def profiles(documents: DataFrame, shingle_words: int, least_percent: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the shingle set, and its blocks (see :func:`block_keys`).

    Of rows with equal sets that are read together, only the first has blocks.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, first, second, keys, spare = [], [], [], [], []
            seen = set()
            for text in text_bytes(batch["text"]):
                found = shingles(text, shingle_words)
                n.append(len(found))
                first.append(int(found.sum().view(np.int64)) if len(found) else 0)
                second.append(int(mixed(found).sum().view(np.int64)) if len(found) else 0)
                fingerprint = n[-1], first[-1], second[-1]
                is_new = len(found) > 0 and fingerprint not in seen
                seen.add(fingerprint)
                own_keys, own_spare = block_keys(found, least_percent) if is_new else (np.empty(0, np.uint64), np.empty(0, np.int64))
                keys.append(own_keys)
                spare.append(own_spare)
            ends = np.cumsum([0] + [len(k) for k in keys])
            blocks = [pa.array(np.concatenate([*keys, np.empty(0, np.uint64)]).view(np.int64)), pa.array(np.concatenate([*spare, np.empty(0, np.int64)]))]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(blocks, ["key", "spare"]))
            columns = [batch["doc_id"], pa.array(n, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "sum_a", "sum_b", "blocks"])

    kind = "doc_id long, n_shingles long, sum_a long, sum_b long, blocks array<struct<key: long, spare: long>>"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(profile, kind)


def bit_sketch(found: np.ndarray) -> np.ndarray:
    """Parity of the shingles that fall on each of ``SKETCH_BITS`` bits."""
    return np.packbits(np.bincount(found & np.uint64(SKETCH_BITS - 1), minlength=SKETCH_BITS) & 1).view(np.uint64)


def linked_classes(ids: list[int], sets: list[np.ndarray], least_percent: int) -> dict[int, int]:
    """The smallest id of the class of each linked set, given that links are looked for among these sets only."""
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), ids[i]))
    ids, sets = [ids[i] for i in order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    sketches = np.array([bit_sketch(s) for s in sets])
    group = np.arange(len(sets))
    for i in range(1, len(sets)):
        low = int(np.searchsorted(sizes, -(-sizes[i] * least_percent // 100)))
        if low >= i:
            continue
        apart = np.bitwise_count(sketches[low:i] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        likely = low + np.flatnonzero(apart <= (sizes[low:i] + sizes[i]) * (100 - least_percent) // (100 + least_percent))
        likely = likely[np.argsort(apart[likely - low], kind="stable")]
        while len(likely):
            j = int(likely[0])
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= least_percent * (len(sets[i]) + len(sets[j]) - common):
                group[group == group[i]] = group[j]
            likely = likely[1:]
            likely = likely[group[likely] != group[i]]
    smallest: dict[int, int] = {}
    for g, doc in zip(group.tolist(), ids, strict=True):
        smallest[g] = min(doc, smallest.get(g, doc))
    return {doc: smallest[g] for g, doc in zip(group.tolist(), ids, strict=True) if smallest[g] != doc}


def compare_cluster(shingle_words: int, least_percent: int) -> Callable[[pa.Table], pa.Table]:
    """A function that finds links between the documents of one cluster part, as edges from each linked document to its class's smallest."""

    def compare(cluster: pa.Table) -> pa.Table:
        sets = [shingles(t, shingle_words) for t in text_bytes(cluster["text"].combine_chunks())]
        found = linked_classes(cluster["doc_id"].to_pylist(), sets, least_percent)
        return pa.table({"a": pa.array(found.keys(), pa.int64()), "b": pa.array(found.values(), pa.int64())})

    return compare


def shared_blocks(blocks: DataFrame, set_id: str) -> DataFrame:
    """(set_id, key) of the blocks that several sets hold, without those that a set leaves out.  Rows may repeat.

    Blocks are dealt out by key once, and only shared ones go on from there to
    be ranked.  A set that holds no more of them than it may leave out is
    linked with nothing.
    """
    by_key = blocks.select(F.col(set_id).alias("set_id"), "key", "spare").repartition("key").dropDuplicates(["key", "set_id", "spare"])
    held = by_key.withColumn("holders", F.count("*").over(Window.partitionBy("key"))).where("holders > 1")
    most_frequent = Window.partitionBy("set_id", "spare").orderBy(F.desc("holders"), "key")
    kept = held.withColumn("place", F.row_number().over(most_frequent)).where(F.col("place") > F.floor(F.col("spare") / BANDS))
    return kept.select("set_id", "key")


def block_edges(blocks: DataFrame, set_id: str = "doc_id") -> DataFrame:
    """Edges (a, b) that hold sets together which share a block that none of them leaves out; needs a set id, key and spare.

    The smallest holder of a block stands for it.  A set is tied to the least
    of those that stand for its blocks, and so are the others of them.  Near
    copies mostly share these, so a large group of them gives about one edge
    for each set, not one for each of its blocks.
    """
    kept = store_table(shared_blocks(blocks, set_id), "blocks")
    standing = kept.select("set_id", F.min("set_id").over(Window.partitionBy("key")).alias("low"))
    tied = standing.groupBy("set_id").agg(F.min("low").alias("b"), F.collect_set("low").alias("lows"))
    edges = tied.select(F.explode(F.array_union("lows", F.array("set_id"))).alias("a"), "b")
    return edges.where(F.col("a") != F.col("b")).distinct()


def similar_classes(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest id that links lead to) of every row; needs doc_id and text.

    Linked texts share at least ``least_percent`` of every 100 of their
    shingles of ``shingle_words`` words.  A text without words is linked with nothing.  Rows that share an id
    count as one document with the links of all its texts.  A row without
    an id keeps a null component.
    """
    with shuffles_freed(documents.sparkSession):
        found, classes = set_classes(documents, shingle_words, least_percent)
    own = found.select("doc_id", *SET)
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id"))
    return own.join(classes, SET, "left").select("doc_id", "n_shingles", component.alias("component_id"))


def set_classes(documents: DataFrame, shingle_words: int, least_percent: int) -> tuple[DataFrame, DataFrame]:
    """Stored profiles of all documents, and the class_id of every set of shingles."""
    found = store_table(profiles(documents, shingle_words, least_percent), "profiles")
    firsts = found.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()).groupBy(*SET).agg(F.min("doc_id").alias("first_id"))
    firsts = store_table(firsts, "sets")
    # Sets go by half of their fingerprint here, so that blocks needn't be joined with the documents that stand for them.
    clusters = connected_components(block_edges(found.select("sum_a", F.inline("blocks")), "sum_a"))
    members = clusters.join(firsts, F.col("node") == F.col("sum_a")).groupBy("component", F.col("first_id").alias("node")).agg(F.max("n_shingles").alias("n"))
    parts = members.groupBy("component").agg(F.ceil(F.sum("n") / TASK_SHINGLES).cast("int").alias("parts"))
    members = members.join(parts, "component").select(F.col("node").alias("member_id"), "component", "parts")
    part = F.pmod(F.xxhash64("member_id"), F.col("parts")).cast("int")
    placed = members.select("member_id", "component", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(placed, F.col("doc_id") == F.col("member_id"))
    pairs = texts.groupBy("component", F.least("part", "other"), F.greatest("part", "other"))
    links = connected_components(pairs.applyInArrow(compare_cluster(shingle_words, least_percent), "a long, b long"))
    return found, firsts.join(links, F.col("first_id") == F.col("node"), "left").select(*SET, F.coalesce("component", "first_id").alias("class_id"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents linked by shingle similarity."""
    ship_package(spark)
    return similar_classes(read_documents(spark, data_dir))
