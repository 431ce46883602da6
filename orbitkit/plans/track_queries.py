"""Queries over exported tracks: one function of (spark, data_dir) per report.

Every query reads the ``tracks`` table of ``data_dir``; parameters are the
job settings named in each docstring.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitkit.operators import distance_quantiles
from orbitkit.operators import proximity as P
from orbitkit.operators.groups import companions
from orbitkit.operators.ordering import first_n, global_rank
from orbitkit.operators.pair_histories import all_pair_histories
from orbitkit.session import shared_dir
from orbitkit.sinks.tables import BUCKETS, merge_latest, read_current
from orbitkit.sources import tracks as TR
from orbitkit.sources.tables import read_table

STEP_KEYS = ["run", "seq_no"]


def _tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracks")


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.track_points(_tracks(spark, data_dir))


def parse_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat ephemeris of the kept track lines: one row per run, object and sample."""
    s = TR.track_samples(_tracks(spark, data_dir))
    return s.select("run", "sat_no", "name", "seq_no", "ts", "x_km", "y_km", "z_km", "speed_km_s")


def upsert_tracks(tracks: DataFrame, root: str, buckets: int = BUCKETS) -> None:
    """Merge exported track lines into the tables under ``root``: the newest track per run and object, and all its lines.

    Lines may come in any order and again; older ones never replace newer ones.
    """
    lines = TR.parse_track_lines(tracks).where("usable")
    merge_latest(lines.drop("usable"), os.path.join(root, "tracks"), ["run", "sat_no"], ["written_at", "line_id"], buckets)
    merge_latest(lines.select("run", "sat_no", "line_id", "written_at"), os.path.join(root, "lines"), ["run", "sat_no", "line_id"], ["written_at"], buckets)


def kept_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Tracks merged by :func:`upsert_tracks`, with their sample count and the number of other lines of the same track."""
    lines = read_current(spark, os.path.join(root, "lines")).groupBy("run", "sat_no").agg((F.count("*") - 1).alias("replaced"))
    return read_current(spark, os.path.join(root, "tracks")).join(lines, ["run", "sat_no"]).select(
        "run", "sat_no", "line_id", "written_at", F.size("pvt").cast("int").alias("samples"), "replaced"
    )


def latest_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and object the line written last, merged into a keyed table, with its sample count and replaced lines."""
    root = shared_dir(spark, "tracks")
    upsert_tracks(_tracks(spark, data_dir), root)
    return kept_tracks(spark, root)


def count_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: distinct lines, usable lines, distinct objects and samples of the kept lines."""
    lines = TR.parse_track_lines(_tracks(spark, data_dir))
    per_run = lines.groupBy("run").agg(
        F.count_distinct("line_id").alias("lines"),
        F.count_distinct(F.when(F.col("usable"), F.col("line_id"))).alias("usable"),
        F.count_distinct(F.when(F.col("usable"), F.col("sat_no"))).alias("objects"),
    )
    kept = TR.latest_tracks(_tracks(spark, data_dir)).groupBy("run").agg(F.sum(F.size("pvt")).cast("long").alias("samples"))
    return per_run.join(kept, "run", "left").select(
        "run", "lines", "usable", "objects", F.coalesce("samples", F.lit(0).cast("long")).alias("samples")
    )


def approx_distinct_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct objects per run, plus one all-runs row with a null run."""
    lines = TR.parse_track_lines(_tracks(spark, data_dir)).where("usable")
    return lines.rollup("run").agg(F.approx_count_distinct("sat_no", 0.01).cast("long").alias("objects"))


def nest_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested track per run and object with at least one sample, samples in step order."""
    t = TR.latest_tracks(_tracks(spark, data_dir))
    return t.where(F.size("pvt") > 0).select("run", "sat_no", "name", "pvt")


def object_at_step(spark: SparkSession, data_dir: str, sat_no: int = 99999, seq_no: int = 3) -> DataFrame:
    """One object's sample at one step in every run, chosen by catalog number."""
    s = TR.track_samples(_tracks(spark, data_dir))
    s = s.where((F.col("sat_no") == sat_no) & (F.col("seq_no") == seq_no))
    return s.select("run", "sat_no", "seq_no", "ts", "x_km", "y_km", "z_km", "speed_km_s")


def others_at_step(spark: SparkSession, data_dir: str, sat_no: int = 99999, seq_no: int = 3) -> DataFrame:
    """Every other object's sample at one step of each run."""
    s = TR.track_samples(_tracks(spark, data_dir))
    s = s.where((F.col("sat_no") != sat_no) & (F.col("seq_no") == seq_no))
    return s.select("run", "sat_no", "name", "ts", "x_km", "y_km", "z_km", "speed_km_s")


def preview_positions(spark: SparkSession, data_dir: str, run: str = "tracks/run-00", n: int = 20) -> DataFrame:
    """The first ``n`` positions of one run in object and step order."""
    t = TR.lines_of_run(_tracks(spark, data_dir), run)
    s = TR.track_samples(t)
    return first_n(s.select("sat_no", "name", "seq_no", "x_km", "y_km", "z_km"), ["sat_no", "seq_no"], n)


def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every unordered pair at every shared sample of each run; no threshold."""
    d = P.pair_distances(points(spark, data_dir), STEP_KEYS)
    return d.select("run", "seq_no", "sat_a", "sat_b", "name_a", "name_b", "ts", "distance_km")


def distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ordered pairs, self-pairs included, with their distance at every sample."""
    return P.distance_matrix(points(spark, data_dir), STEP_KEYS).select("run", "seq_no", "sat_a", "sat_b", "distance_km")


def distances_from_target(spark: SparkSession, data_dir: str, target: int = 99999) -> DataFrame:
    """Distance from one target object to every other object at each shared sample."""
    return P.distances_from(points(spark, data_dir), STEP_KEYS, target)


def close_passes(spark: SparkSession, data_dir: str, max_km: float = 10.0) -> DataFrame:
    """Unordered pairs at or under ``max_km`` at the same sample of a run."""
    c = P.close_passes(points(spark, data_dir), STEP_KEYS, max_km)
    return c.select("run", "seq_no", "ts", "sat_a", "sat_b", "name_a", "name_b", "distance_km")


def ranked_close_passes(spark: SparkSession, data_dir: str, max_km: float = 50.0) -> DataFrame:
    """Close passes under ``max_km`` across all runs, ranked nearest first."""
    c = P.close_passes(points(spark, data_dir), STEP_KEYS, max_km, with_names=False)
    c = c.select("run", "seq_no", "sat_a", "sat_b", "distance_km")
    return global_rank(c, ["distance_km", "sat_a", "sat_b", "run", "seq_no"])


def closest_approach_per_pair(spark: SparkSession, data_dir: str, max_km: float = 100.0) -> DataFrame:
    """Per run and pair that comes within ``max_km``: its nearest sample and close-sample count."""
    c = P.close_passes(points(spark, data_dir), STEP_KEYS, max_km, with_names=False)
    return P.closest_approach(c, ["run"])


def nearest_neighbours(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest other objects of every object at every sample."""
    return P.nearest_neighbours(points(spark, data_dir), STEP_KEYS, k)


def close_pass_partners(spark: SparkSession, data_dir: str, max_km: float = 10.0) -> DataFrame:
    """Per object: distinct partners within ``max_km``, close samples and least distance."""
    c = P.close_passes(points(spark, data_dir), STEP_KEYS, max_km, with_names=False)
    return P.close_pass_partners(c)


def pair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and pair, all shared samples as (distance, time), nearest first."""
    return all_pair_histories(points(spark, data_dir), ["run"])


def pair_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentile pair distances per run and step, exact pair count."""
    return distance_quantiles.pair_distance_quantiles(points(spark, data_dir), STEP_KEYS)


def flying_together(spark: SparkSession, data_dir: str, max_km: float = 10.0) -> DataFrame:
    """Groups of objects that stay within ``max_km`` of each other through a run, such as docked modules."""
    return companions(points(spark, data_dir), "run", "seq_no", max_km)
