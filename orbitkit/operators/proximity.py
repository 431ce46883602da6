"""Pair distances, distance matrices and close passes as distributed joins.

Points are rows of ``(keys..., sat_no, name, ts, x_km, y_km, z_km)`` where
the keys (for example ``run`` and ``seq_no``) name one shared instant.

* All-pairs operators join on the instant keys plus a fan-out bucket: the
  left side is hashed into ``fanout`` buckets by ``sat_no`` and the right
  side is replicated once per bucket.  The bucket count is measured from
  the largest instant, so an instant holding a large share of all points
  is spread over many tasks, while every pair is produced exactly once.
* Radius operators bucket space into cubic cells a little larger than the
  radius and equi-join each point's cell against the 27 cells around the
  other point, so only nearby candidates are ever compared.  A crowded cell
  is split by its own count and other cells are left alone.  Neither side is
  broadcast: both grow with the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Points per bucket aimed for when an instant (or cell) is split for a pair join.
POINTS_PER_BUCKET = 512
# Cells are this much wider than the radius so rounding at a cell edge never loses a pair.
CELL_MARGIN = 1.0 + 1e-9
# Smallest cell edge (km), so a zero radius still has a positive cell.
MIN_CELL_KM = 1e-3

POINT_COLUMNS = ["sat_no", "name", "ts", "x_km", "y_km", "z_km"]


def distance_km(a: str, b: str) -> Column:
    """Euclidean distance between the points of struct columns ``a`` and ``b``."""
    dx = F.col(f"{a}.x_km") - F.col(f"{b}.x_km")
    dy = F.col(f"{a}.y_km") - F.col(f"{b}.y_km")
    dz = F.col(f"{a}.z_km") - F.col(f"{b}.z_km")
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def _sides(points: DataFrame, keys: list[str], extra: list[str]):
    cols = [c for c in POINT_COLUMNS + extra if c in points.columns]
    packed = points.select(*keys, F.struct(*cols).alias("p"))
    return packed, cols


def _pair_output(joined: DataFrame, keys: list[str], with_names: bool) -> DataFrame:
    out = [*keys, F.col("a.sat_no").alias("sat_a"), F.col("b.sat_no").alias("sat_b")]
    if with_names:
        out += [F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b")]
    out += [F.col("a.ts").alias("ts"), distance_km("a", "b").alias("distance_km")]
    return joined.select(*out)


def measured_fanout(points: DataFrame, keys: list[str]) -> int:
    """Buckets needed so the largest group of ``keys`` holds about :data:`POINTS_PER_BUCKET` left points per task.

    One small aggregation measures the largest group; a group holding a
    large share of all points is then split over many tasks.
    """
    largest = points.groupBy(*keys).count().agg(F.max("count")).first()[0]
    if not largest:
        return 1
    return max(1, math.ceil(largest / POINTS_PER_BUCKET))


def _fanout_join(points: DataFrame, keys: list[str], fanout: int | None, condition) -> DataFrame:
    """Join points with themselves on ``keys`` with left-side hash buckets and right-side replicas."""
    packed, _ = _sides(points, keys, [])
    fanout = measured_fanout(points, keys) if fanout is None else max(1, int(fanout))
    left = packed.select(*keys, F.pmod(F.xxhash64("p.sat_no"), F.lit(fanout)).alias("_bucket"), F.col("p").alias("a"))
    right = packed.select(
        *keys, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(fanout - 1).cast("long"))).alias("_bucket"), F.col("p").alias("b")
    )
    cond = [left[k].eqNullSafe(right[k]) for k in keys] + [left["_bucket"] == right["_bucket"]]
    joined = left.join(right, cond)
    joined = joined.select(*[left[k].alias(k) for k in keys], "a", "b")
    return joined.where(condition) if condition is not None else joined


def pair_distances(points: DataFrame, keys: list[str], fanout: int | None = None, with_names: bool = True) -> DataFrame:
    """Every unordered pair (sat_a < sat_b) sharing the instant ``keys``, with its distance; no threshold.

    Without ``fanout`` the bucket count is measured from the largest instant.
    """
    joined = _fanout_join(points, keys, fanout, F.col("a.sat_no") < F.col("b.sat_no"))
    return _pair_output(joined, keys, with_names)


def distance_matrix(points: DataFrame, keys: list[str], fanout: int | None = None, with_names: bool = False) -> DataFrame:
    """Every ordered pair sharing the instant ``keys``, self-pairs included at distance 0."""
    joined = _fanout_join(points, keys, fanout, None)
    return _pair_output(joined, keys, with_names)


def _cell(c: str, size: float) -> Column:
    return F.floor(F.col(c) / F.lit(size)).cast("long")


def radius_pairs(left: DataFrame, right: DataFrame, keys: list[str], max_km: float, condition=None, bucket_points: int | None = None) -> DataFrame:
    """Pairs (a from ``left``, b from ``right``) at the same instant within ``max_km``, as struct columns a and b.

    Space is bucketed into cubes a little wider than the radius; each
    right point is replicated into the 27 cells around it and the sides
    are equi-joined on (instant, cell), so only neighbouring points are
    compared.  ``condition`` filters candidate pairs before the distance.

    A cell with more than :data:`POINTS_PER_BUCKET` left points is split into
    buckets of about that many, and only right points of such a cell are
    replicated per bucket.  ``bucket_points`` sets another bucket size.
    """
    size = max(float(max_km), MIN_CELL_KM) * CELL_MARGIN
    bucket_points = bucket_points or POINTS_PER_BUCKET
    cell = [*keys, "_cx", "_cy", "_cz"]

    def cells(points: DataFrame, name: str) -> DataFrame:
        packed, _ = _sides(points, keys, [])
        return packed.select(
            *keys, F.col("p").alias(name),
            _cell("p.x_km", size).alias("_cx"), _cell("p.y_km", size).alias("_cy"), _cell("p.z_km", size).alias("_cz"),
        )

    lhs = cells(left, "a")
    crowded = lhs.groupBy(*cell).count().where(F.col("count") > bucket_points)
    crowded = crowded.select(*[F.col(c).alias(f"{c}_crowded") for c in cell], F.ceil(F.col("count") / bucket_points).alias("_buckets"))

    def with_buckets(points: DataFrame) -> DataFrame:
        same = [F.col(c).eqNullSafe(F.col(f"{c}_crowded")) for c in cell]
        return points.join(crowded, same, "left").withColumn("_buckets", F.coalesce("_buckets", F.lit(1).cast("long"))).drop(*[f"{c}_crowded" for c in cell])

    lhs = with_buckets(lhs).withColumn("_bucket", F.pmod(F.xxhash64("a.sat_no"), F.col("_buckets"))).drop("_buckets")
    offsets = F.array(*[F.lit(v) for v in (-1, 0, 1)])
    rhs = cells(right, "b")
    for axis in ("_cx", "_cy", "_cz"):
        rhs = rhs.withColumn("_step", F.explode(offsets)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
    rhs = with_buckets(rhs)
    rhs = rhs.withColumn("_bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_buckets") - 1))).drop("_buckets")
    cond = [lhs[k].eqNullSafe(rhs[k]) for k in keys] + [lhs[c] == rhs[c] for c in ("_cx", "_cy", "_cz", "_bucket")]
    # The size estimate of a replicated side is too low; the hint keeps it from being broadcast.
    joined = lhs.hint("merge").join(rhs, cond).select(*[lhs[k].alias(k) for k in keys], "a", "b")
    if condition is not None:
        joined = joined.where(condition)
    return joined.where(distance_km("a", "b") <= F.lit(float(max_km)))


def close_passes(points: DataFrame, keys: list[str], max_km: float, with_names: bool = True, bucket_points: int | None = None) -> DataFrame:
    """Unordered pairs (sat_a < sat_b) at or under ``max_km`` at the same instant.

    Each pair appears once per instant.  Rows with non-finite coordinates
    must be removed by the caller (they have no cell).
    """
    joined = radius_pairs(points, points, keys, max_km, F.col("a.sat_no") < F.col("b.sat_no"), bucket_points)
    return _pair_output(joined, keys, with_names)


def within_distance(pairs: DataFrame, max_km: float) -> DataFrame:
    """Pairs at or under ``max_km``; NaN distances never qualify."""
    return pairs.where(~F.isnan("distance_km") & (F.col("distance_km") <= F.lit(float(max_km))))


def sort_by_distance(pairs: DataFrame, keys_after: list[str] | None = None) -> DataFrame:
    """Pairs in one global order: distance ascending (NaN last), then sat_a, sat_b and ``keys_after``."""
    return pairs.orderBy("distance_km", "sat_a", "sat_b", *(keys_after or []))


def distances_from(points: DataFrame, keys: list[str], target_sat_no: int) -> DataFrame:
    """Distance from one target object (chosen by number) to every other object at each shared instant.

    The target's rows are few per instant; adaptive execution turns this
    into a broadcast join only after measuring their size at run time.
    """
    target = points.where(F.col("sat_no") == F.lit(target_sat_no)).select(
        *keys, F.struct("x_km", "y_km", "z_km").alias("t")
    )
    others = points.where(F.col("sat_no") != F.lit(target_sat_no)).select(
        *keys, "sat_no", "name", F.struct("x_km", "y_km", "z_km").alias("o")
    )
    joined = others.join(target, keys)
    return joined.select(*keys, "sat_no", "name", distance_km("o", "t").alias("distance_km"))


def nearest_neighbours(points: DataFrame, keys: list[str], k: int = 3, start_km: float | None = None, growth: float = 4.0) -> DataFrame:
    """For each object and instant, its ``k`` nearest other objects ranked by distance, then sat_no.

    Exact without comparing all pairs: a radius join finds every neighbour
    within ``start_km``; a point with at least ``k`` neighbours inside the
    radius already knows its ``k`` nearest.  The remaining points repeat
    the search with a radius ``growth`` times larger, until the radius
    covers the whole point cloud, where every point is resolved.  Each
    round only joins the still unresolved points against all points.

    Without ``start_km`` the first radius is sized from the data so that
    about ``4k`` neighbours are expected per point: the median distance
    from the origin times (4k / points per instant) ** (1/3).
    """
    pts = store_ranked(points.select(*keys, *[c for c in POINT_COLUMNS if c in points.columns]))
    norm = F.sqrt(F.col("x_km") ** 2 + F.col("y_km") ** 2 + F.col("z_km") ** 2)
    stats = pts.agg(
        F.max(F.greatest(F.abs("x_km"), F.abs("y_km"), F.abs("z_km"))).alias("m"),
        F.percentile_approx(norm, 0.5, 1000).alias("median_r"),
        F.count("*").alias("n"),
        F.count_distinct(*keys).alias("instants"),
    ).first()
    extent = stats["m"] or 0.0
    covering = 2.0 * math.sqrt(3.0) * float(extent) + 1.0
    w = Window.partitionBy(*keys, "sat_no").orderBy("distance_km", "nb_sat_no")
    pending = pts
    results = []
    if start_km is None:
        per_instant = max(stats["n"] / max(stats["instants"], 1), 1.0)
        start_km = max(float(stats["median_r"] or 0.0) * (4.0 * k / per_instant) ** (1.0 / 3.0), MIN_CELL_KM)
    radius = float(start_km)
    while True:
        final = radius >= covering
        pairs = radius_pairs(pending, pts, keys, radius, F.col("a.sat_no") != F.col("b.sat_no")).select(
            *keys, F.col("a.sat_no").alias("sat_no"), F.col("b.sat_no").alias("nb_sat_no"), distance_km("a", "b").alias("distance_km")
        )
        ranked = pairs.select("*", F.row_number().over(w).alias("nb_rank"), F.count("*").over(Window.partitionBy(*keys, "sat_no")).alias("_found"))
        ranked = store_ranked(ranked.where(F.col("nb_rank") <= k))
        done = ranked if final else ranked.where(F.col("_found") >= k)
        results.append(done.drop("_found"))
        if final:
            break
        resolved = done.select(*keys, "sat_no").distinct()
        pending = pending.join(resolved, [*keys, "sat_no"], "left_anti")
        pending = store_ranked(pending)
        if pending.isEmpty():
            break
        radius = min(radius * growth, covering)
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(*keys, "sat_no", F.col("nb_rank").cast("int").alias("nb_rank"), "nb_sat_no", "distance_km")


def store_ranked(df: DataFrame) -> DataFrame:
    """Write an input or intermediate of the neighbour search to the shared folder and read it back."""
    from orbitkit.session import store_table

    return store_table(df, "neighbours")


def closest_approach(passes: DataFrame, keys_without_step: list[str], step: str = "seq_no") -> DataFrame:
    """Per pair, the nearest of its close samples (ties: earliest step) and how many samples are close."""
    best = F.min_by(F.struct(step, "ts"), F.struct("distance_km", step))
    agg = passes.groupBy(*keys_without_step, "sat_a", "sat_b").agg(
        F.min("distance_km").alias("min_km"), best.alias("_b"), F.count("*").cast("int").alias("samples_within")
    )
    return agg.select(
        *keys_without_step, "sat_a", "sat_b", "min_km",
        F.col(f"_b.{step}").alias(f"min_{step}"), F.col("_b.ts").alias("min_ts"), "samples_within",
    )


def close_pass_partners(passes: DataFrame) -> DataFrame:
    """Per object: distinct partners, close samples it takes part in, and its least distance."""
    both = passes.select(F.col("sat_a").alias("sat_no"), F.col("sat_b").alias("other"), "distance_km").unionByName(
        passes.select(F.col("sat_b").alias("sat_no"), F.col("sat_a").alias("other"), "distance_km")
    )
    return both.groupBy("sat_no").agg(
        F.count_distinct("other").alias("partners"),
        F.count("*").alias("close_samples"),
        F.min("distance_km").alias("min_km"),
    )


def pair_history(pairs: DataFrame, keys_without_step: list[str]) -> DataFrame:
    """Per pair, all (distance, time) samples sorted by distance then time."""
    return pairs.groupBy(*keys_without_step, "sat_a", "sat_b").agg(
        F.array_sort(F.collect_list(F.struct("distance_km", "ts"))).alias("samples")
    )
