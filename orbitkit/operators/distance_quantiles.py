"""Percentiles of the distances of all pairs at each instant, without a row for each pair.

Each task gets the points of two blocks of objects, and turns the distances
between them into a short summary: every so manyth of the sorted distances,
with the number of distances that it stands for.  Only points and summaries
are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitkit.operators.pair_histories import AXES, between_blocks, block_count
from orbitkit.session import ship_package

#: Objects in a block, about.
BLOCK_OBJECTS = 2048
#: Distances that a task sorts at once, about.
PAIRS = 1 << 21
#: Distances in a summary at most.  A rank is wrong by less than 1 in this many of an instant's pairs, and 1 for each summary.
SUMMARY = 2048


def summarised(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most :data:`SUMMARY` of the distances in ascending order, each with the number of those up to it and above the one before."""
    distances.sort()
    each = -(-len(distances) // SUMMARY) or 1
    ends = np.minimum(np.arange(each, len(distances) + each, each), len(distances))
    return distances[ends - 1], np.diff(ends, prepend=0)


def summaries_of_blocks(points: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Summaries of the distances between the two blocks of a task, each pair of different objects once."""
    left, right = points["left"][0].as_py(), points["right"][0].as_py()
    sat, block = points["sat_no"].to_numpy(), points["block"].to_numpy()
    place = [points[axis].to_numpy() for axis in AXES]
    a, b = np.flatnonzero(block == left), np.flatnonzero(block == right)
    stretch = max(1, PAIRS // max(1, len(b)))
    for first in range(0, len(a), stretch):
        one = a[first : first + stretch]
        distance = np.zeros((len(one), len(b)))
        for axis in place:
            gap = np.subtract.outer(axis[one], axis[b])
            gap *= gap
            distance += gap
        np.sqrt(distance, out=distance)
        yield summarised(distance[np.less.outer(sat[one], sat[b])] if left == right else distance.ravel())


def pair_distance_quantiles(points: DataFrame, keys: list[str]) -> DataFrame:
    """Exact number of pairs and approximate 1st, 50th and 99th percentile of their distances per instant ``keys``.

    Each percentile is the distance of some pair, and ``points`` is read twice.
    """
    ship_package(points.sparkSession)
    summary = T.StructType([*[points.schema[k] for k in keys], T.StructField("distance_km", T.DoubleType()), T.StructField("stands_for", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        for distance, count in summaries_of_blocks(table):
            same = [pa.repeat(table[k][0], len(distance)) for k in keys]
            yield pa.RecordBatch.from_arrays([*same, pa.array(distance), pa.array(count, pa.int64())], summary.names)

    dealt = between_blocks(points.select(*keys, "sat_no", *AXES), block_count(points, keys, BLOCK_OBJECTS))
    summaries = dealt.groupBy(*keys, "left", "right").applyInArrow(run, summary)
    instant = Window.partitionBy(*keys)
    ranked = summaries.select(
        *keys, "distance_km", F.sum("stands_for").over(instant.orderBy("distance_km")).alias("rank"), F.sum("stands_for").over(instant).alias("pairs")
    )

    def percentile(p: int) -> Column:
        return F.min(F.when(F.col("rank") >= F.ceil(F.col("pairs") * p / 100), F.col("distance_km")))

    return ranked.groupBy(*keys).agg(F.max("pairs").alias("pairs"), percentile(1).alias("p01"), percentile(50).alias("p50"), percentile(99).alias("p99"))
