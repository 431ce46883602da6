"""Nearest vectors by cosine, through a tree of k-means cells.

A tree is fitted on a bounded sample and every vector is filed in one of its
leaves.  A query visits leaves best-bin-first: a priority queue holds the
cells seen so far and always opens the one whose centre is nearest.  How many
leaves a query visits is calibrated: it widens until test queries, whose true
neighbours are known from comparing them with all vectors, find enough of them.
A query whose leaves hold too few vectors for an answer goes on to further ones.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbitkit.session import ship_package, store_table

#: Vectors that the tree is fitted on, about.
SAMPLE = 20_000
#: Children of a cell.
BRANCHES = 8
#: Vectors in a leaf, about, and sampled vectors that a leaf needs.
LEAF_ROWS = 400
LEAF_SAMPLE = 8
#: Queries whose true neighbours calibrate the search, about, and the part of them to be found.
TEST_QUERIES = 200
RECALL = 0.98
#: Neighbouring leaves are compared together, in groups of about this many vectors.
GROUP_ROWS = 5_000
#: Queries that a task compares with one group, about.
GROUP_QUERIES = 20_000


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


class CellTree:
    """Cells with unit centres; ``children[i]`` is empty for a leaf, whose number is ``leaf[i]``."""

    def __init__(self, sample: np.ndarray, n_leaves: int, seed: int = 0):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaf: list[int] = []
        self.n_leaves = 0
        if len(sample):
            rng = np.random.default_rng(seed)
            self._grow(unit(sample), sample.mean(axis=0), max(LEAF_SAMPLE, len(sample) // n_leaves), rng)

    def _grow(self, rows: np.ndarray, centre: np.ndarray, enough: int, rng: np.random.Generator) -> int:
        cell = len(self.centres)
        self.centres.append(centre)
        self.children.append([])
        self.leaf.append(-1)
        groups = []
        if len(rows) > enough:
            centres = rows[rng.choice(len(rows), BRANCHES, replace=False)]
            for _ in range(10):
                nearest = (rows @ centres.T).argmax(axis=1)
                present = np.unique(nearest)
                centres = unit(np.array([rows[nearest == k].mean(axis=0) for k in present]) + 1e-12)
            nearest = (rows @ centres.T).argmax(axis=1)
            groups = [(rows[nearest == k], centres[k]) for k in np.unique(nearest)]
        if len(groups) > 1:
            self.children[cell] = [self._grow(own, c, enough, rng) for own, c in groups]
        else:
            self.leaf[cell] = self.n_leaves
            self.n_leaves += 1
        return cell

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector: at every level the child with the nearest centre."""
        found = np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            cell, rows = waiting.pop()
            if not self.children[cell]:
                found[rows] = self.leaf[cell]
            elif len(rows):
                nearest = (vectors[rows] @ np.array([self.centres[c] for c in self.children[cell]]).T).argmax(axis=1)
                waiting += [(child, rows[nearest == k]) for k, child in enumerate(self.children[cell])]
        return found

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        queue = [(0.0, 0)]
        while queue:
            _, cell = heapq.heappop(queue)
            if not self.children[cell]:
                yield self.leaf[cell]
            for child in self.children[cell]:
                heapq.heappush(queue, (-float(self.centres[child] @ query), child))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that has a direction: no null, zero or non-finite values in it."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.cast("array<double>").alias("embedding"))
    return rows.where(F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False)))


def nearest_of(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, k: int, visited=None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per query, ids and cosines of the k nearest rows, ties to the smaller id.

    ``visited(first, last)`` says which rows the queries numbered first to last - 1 may see.

    A matrix product picks the candidates; their cosines are then computed
    one by one, so that equal vectors get equal scores.
    """
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    for start in range(0, len(queries), 256):
        block = queries[start : start + 256]
        rough = (block @ vectors.T) / lengths
        if visited is not None:
            rough[~visited(start, start + len(block))] = -np.inf
        kth = np.partition(rough, -min(k, rough.shape[1]), axis=1)[:, -min(k, rough.shape[1])]
        for query, row, least in zip(block, rough, kth, strict=True):
            near = np.flatnonzero((row >= least - 1e-9 * np.sqrt(query @ query)) & (row > -np.inf))
            score = (vectors[near] * query).sum(axis=1) / (lengths[near] * np.sqrt((query * query).sum()))
            order = np.lexsort([ids[near], -score])[:k]
            yield ids[near][order], score[order]


def true_neighbours(index: DataFrame, tests: np.ndarray, k: int) -> list:
    """(test, leaf) of the k nearest rows of each test vector but the first, which is the vector itself."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, leaves = batch["vec_id"].to_numpy(), batch["leaf"].to_numpy()
                leaf_of = dict(zip(ids.tolist(), leaves.tolist(), strict=True))
                rows = [(t, i, leaf_of[i], s) for t, (near, score) in enumerate(nearest_of(ids, matrix(batch["embedding"]), tests, k)) for i, s in zip(near.tolist(), score.tolist())]
                yield pa.RecordBatch.from_pylist([dict(zip(("test", "vec_id", "leaf", "score"), r)) for r in rows])

    near = index.mapInArrow(compare, "test long, vec_id long, leaf long, score double")
    best = Window.partitionBy("test").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank").between(2, k)).select("test", "leaf").collect()


def calibrated_visits(tree: CellTree, tests: np.ndarray, neighbours: list, recall: float = RECALL) -> int:
    """Leaves to visit so that ``recall`` of the true neighbours lie in them; all leaves if fewer do not suffice."""
    places = [{leaf: i for i, leaf in enumerate(tree.visits(q))} for q in unit(tests)]
    needed = np.sort([places[r["test"]][r["leaf"]] + 1 for r in neighbours])
    visits = 1
    while visits < tree.n_leaves and np.searchsorted(needed, visits, side="right") < recall * len(needed):
        visits += 1
    return visits


def opened_leaves(tree: CellTree, query: np.ndarray, visits: int, sizes: np.ndarray, enough: int) -> np.ndarray:
    """The nearest ``visits`` leaves in order of their numbers, and further ones until they hold ``enough`` vectors or none is left."""
    opened, held = [], 0
    for leaf in tree.visits(query):
        if len(opened) >= visits and held >= enough:
            break
        opened.append(leaf)
        held += int(sizes[leaf])
    return np.sort(np.array(opened, np.int64))


def nearest_vectors(vectors: DataFrame, is_query, k: int = 5, seed: int = 0) -> DataFrame:
    """query_id, rank, vec_id and score of the k nearest other rows of every row for which ``is_query`` holds.

    Needs vec_id and embedding.  Null, zero and non-finite vectors take no
    part, nor do vectors whose length differs from that of most sampled ones.
    Equal vectors are searched once, and of equal vectors only the k + 1
    smallest ids can be among the nearest, so only they are filed.
    """
    kind = "query_id long, rank int, vec_id long, score double"
    rows = store_table(usable(vectors), "vectors")
    n_rows = rows.count()
    chance = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(chance < min(1.0, SAMPLE / max(1, n_rows))).toArrow()
    if not n_rows or not len(sample):
        return vectors.sparkSession.createDataFrame([], kind)
    sizes = np.array([len(v) for v in sample["embedding"].to_pylist()])
    dimension = int(np.bincount(sizes).argmax())
    sample = matrix(sample["embedding"].filter(pa.array(sizes == dimension)))
    rows = rows.where(F.size("embedding") == dimension)
    tree = CellTree(sample, max(1, n_rows // LEAF_ROWS), seed)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.file(matrix(batch["embedding"]) if batch.num_rows else np.empty((0, dimension)))))

    same = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = rows.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1).select("vec_id", "embedding")
    index = store_table(distinct.mapInArrow(file, "vec_id long, embedding array<double>, leaf long"), "index")

    tests = np.unique(sample, axis=0)
    tests = tests[np.random.default_rng(seed).permutation(len(tests))[:TEST_QUERIES]]
    visits = calibrated_visits(tree, tests, true_neighbours(index, tests, k + 1))

    # One row per leaf, and leaves are no more than the sample: a bounded table.
    filed = {r["leaf"]: r["count"] for r in index.groupBy("leaf").count().collect()}
    sizes = np.array([filed.get(leaf, 0) for leaf in range(tree.n_leaves)])
    # Leaves are numbered depth first, so those with close numbers are close.  A crowded group is split by id.
    group_of = (np.cumsum(sizes) - sizes) // GROUP_ROWS
    parts = np.maximum(1, np.bincount(group_of, sizes).astype(np.int64) // (2 * GROUP_ROWS))
    queries = rows.where(is_query)
    searched = store_table(queries.groupBy("embedding").agg(F.min("vec_id").alias("first_id")), "queries")
    query_parts = 1 + searched.count() * visits // (tree.n_leaves * GROUP_QUERIES)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, groups, part, leaves = [], [], [], []
            for i, query in enumerate(unit(matrix(batch["embedding"])) if batch.num_rows else ()):
                opened = opened_leaves(tree, query, visits, sizes, k + 1)
                for group in np.unique(group_of[opened]).tolist():
                    for p in range(int(parts[group])):
                        source.append(i)
                        groups.append(group)
                        part.append(p)
                        leaves.append(opened[group_of[opened] == group].tolist())
            out = batch.take(pa.array(source, pa.int64()))
            for name, values, kind in (("group", groups, pa.int64()), ("part", part, pa.int64()), ("leaves", leaves, pa.list_(pa.int64()))):
                out = out.append_column(name, pa.array(values, kind))
            yield out

    asked = searched.mapInArrow(visit, "embedding array<double>, first_id long, group long, part long, leaves array<long>")
    asked = asked.withColumn("query_part", F.pmod(F.xxhash64("first_id"), F.lit(query_parts)))
    group = F.lit(group_of.tolist())[F.col("leaf").cast("int")]
    offered = index.withColumn("group", group.cast("long")).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts.tolist())[F.col("group").cast("int")]))
    offered = offered.withColumn("query_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_parts - 1).cast("long"))))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            filed_in = left["leaf"].to_numpy()
            opened = right["leaves"].to_pylist()

            def visited(first: int, last: int) -> np.ndarray:
                return np.array([np.isin(filed_in, leaves) for leaves in opened[first:last]])

            near = nearest_of(left["vec_id"].to_numpy(), matrix(left["embedding"]), matrix(right["embedding"]), k + 1, visited)
            found = [(q, i, s) for q, (ids, scores) in zip(right["first_id"].to_pylist(), near, strict=True) for i, s in zip(ids.tolist(), scores.tolist())]
        columns = list(zip(*found)) or [[]] * 3
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("first_id", "near_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)})

    keys = ["group", "part", "query_part"]
    near = offered.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(compare, "first_id long, near_id long, score double")
    best = Window.partitionBy("first_id").orderBy(F.desc("score"), "near_id")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    answers = queries.join(searched, "embedding").select(F.col("vec_id").alias("query_id"), "first_id").join(near, "first_id").where(F.col("near_id") != F.col("query_id"))
    own = Window.partitionBy("query_id").orderBy("place")
    return answers.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k).select("query_id", "rank", F.col("near_id").alias("vec_id"), "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    ship_package(spark)
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
