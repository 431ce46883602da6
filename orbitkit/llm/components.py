"""Connected components of a graph that is stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitkit.session import store_table


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Every round gives each node the smallest label among its neighbours and
    then the label of that label, so long chains shrink quickly.  Labels
    are stored after each round, which keeps plans short and lets a lost
    executor's work be read again.
    """
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = edges.select(F.inline(ways)).distinct()
    both = store_table(both, "edges")
    labels = store_table(both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("component")), "labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy("a").agg(F.min("component").alias("low"))
        lower = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("component").alias("old"), F.least("component", "low").alias("low"))
        next_label = lower.select(F.col("node").alias("via"), F.col("low").alias("lowest"))
        moved = store_table(lower.join(next_label, F.col("low") == F.col("via")).select("node", "old", F.least("low", "lowest").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where(F.col("component") != F.col("old")).isEmpty():
            return labels
