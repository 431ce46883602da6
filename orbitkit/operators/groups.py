"""Groups of objects that fly together, as connected components of pairs that never part."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitkit.operators.proximity import close_passes
from orbitkit.session import store_table


def lasting_pairs(points: DataFrame, keys: list[str], step: str, max_km: float) -> DataFrame:
    """Pairs (sat_a < sat_b) within ``max_km`` of each other at every step they share, of which there must be two.

    Pairs that are ever close are found by a radius join.  Only for those are
    the shared steps counted, so no pairs of distant objects are made.  An
    object with several points at a step must be close with all of them.
    """
    points = points.where(F.col(step).isNotNull())
    close = close_passes(points, [*keys, step], max_km, with_names=False)
    close = close.groupBy(*keys, "sat_a", "sat_b").agg(F.count("*").alias("close"), F.count_distinct(step).alias("steps")).where("steps > 1")
    held = points.groupBy(*keys, "sat_no", step).count()

    def side(name: str) -> DataFrame:
        return held.withColumnsRenamed({"sat_no": f"sat_{name}", "count": f"count_{name}"})

    shared = close.join(side("a"), [*keys, "sat_a"]).join(side("b"), [*keys, "sat_b", step])
    every = shared.groupBy(*keys, "sat_a", "sat_b", "close").agg(F.sum(F.col("count_a") * F.col("count_b")).alias("all"))
    return every.where(F.col("close") == F.col("all")).select(*keys, "sat_a", "sat_b")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Each round gives every node the smallest label around it.  Then labels
    that have got a smaller one themselves are replaced by it, so long
    chains shrink quickly.  Only these labels are looked up: the many members
    of a settled group are never gathered at its name.  Labels are stored
    after each round.
    """
    both = store_table(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = store_table(both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("component")), "labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy("a").agg(F.min("component").alias("low"))
        lower = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("component").alias("before"), F.least("component", "low").alias("component"))
        lower = store_table(lower, "labels")
        used = lower.select(F.col("component").alias("label")).distinct()
        moved = lower.join(used, F.col("node") == F.col("label")).where(F.col("component") != F.col("label")).select("label", F.col("component").alias("onward"))
        jumped = lower.join(store_table(moved, "moved-labels"), F.col("component") == F.col("label"), "left")
        labels = store_table(jumped.select("node", "before", F.coalesce("onward", "component").alias("component")), "labels")
        if labels.where(F.col("component") != F.col("before")).isEmpty():
            return labels.select("node", "component")


def companions(points: DataFrame, run: str, step: str, max_km: float) -> DataFrame:
    """Per run, the objects that stay within ``max_km`` of another one, with their group.

    ``group_no`` is the smallest catalog number of the group and ``members``
    its size.  Objects may belong together through others, and two of a
    group can be further apart.
    """
    pairs = lasting_pairs(points, [run], step, max_km)
    edges = pairs.select(*[F.struct(run, F.col(f"sat_{side}").alias("sat_no")).alias(side) for side in "ab"])
    found = connected_components(edges)
    sizes = found.groupBy("component").agg(F.count("*").cast("int").alias("members"))
    return found.join(sizes, "component").select("node.*", F.col("component.sat_no").alias("group_no"), "members")
