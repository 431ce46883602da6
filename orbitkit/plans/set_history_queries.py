"""Queries over the whole history of element sets, not only the newest of each object."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitkit.operators import frames as FR
from orbitkit.operators import propagation as PR
from orbitkit.operators import set_history as SH
from orbitkit.operators.catalog import EARTH_RADIUS_KM, decode_elements, latest_valid
from orbitkit.plans.catalog_queries import DAY_START, VALID_SETS_CTE
from orbitkit.session import store_table
from orbitkit.sources.tables import read_table


def all_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered sets together with those that operators publish for their own objects."""
    return read_table(spark, data_dir, "element_sets").unionByName(read_table(spark, data_dir, "operator_sets"))


def element_set_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successive sets of each object with the change in mean motion and eccentricity since the one before."""
    sets = SH.sets_by_epoch(all_sets(spark, data_dir)).withColumnRenamed("mean_motion_rev_day", "mean_motion")
    linked = SH.with_neighbour(sets, ["epoch_ts", "mean_motion", "eccentricity"])
    return linked.select(
        "sat_no", "epoch_ts", "set_id", "source", "mean_motion", "eccentricity",
        F.col("neighbour.epoch_ts").alias("previous_epoch_ts"),
        (F.col("mean_motion") - F.col("neighbour.mean_motion")).alias("mean_motion_change"),
        (F.col("eccentricity") - F.col("neighbour.eccentricity")).alias("eccentricity_change"),
    )


def historical_ephemeris(
    spark: SparkSession, data_dir: str, start: str = "2023-10-01T00:00:00Z", end: str = "2024-01-01T00:00:00Z", step_sec: int = 3600
) -> DataFrame:
    """Earth-fixed position of every object at each instant before ``end``, from the set in force then; stored as a table."""
    first = PR.utc(start)
    steps = PR.grid_steps(step_sec, (PR.utc(end) - first).total_seconds() / 3600)
    sets = SH.sets_by_epoch(read_table(spark, data_dir, "element_sets"))
    states = PR.propagate(SH.sets_in_force(sets, first, step_sec, steps)).where("ok")
    return store_table(FR.teme_to_earth_fixed(states).select("sat_no", "ts", "set_id", "x_km", "y_km", "z_km"), "historical-ephemeris")


def ephemeris_gaps(spark: SparkSession, data_dir: str, start: str = DAY_START, step_sec: int = 3600, hours: float = 24) -> DataFrame:
    """Instants where an object's newest set fails between instants where it succeeds.

    A position inside the Earth is a failure too.
    """
    order = ["epoch_ts", "fetched_at", "set_id"]
    newest = store_table(latest_valid(decode_elements(all_sets(spark, data_dir)), order, ["set_id", "source", *PR.ELEMENT_INPUTS]), "catalog")
    states = PR.ephemeris_teme(newest, PR.utc(start), step_sec, hours)
    radius = F.sqrt(F.col("x_km") ** 2 + F.col("y_km") ** 2 + F.col("z_km") ** 2)
    failed = ~F.col("ok") | (radius < EARTH_RADIUS_KM)
    gaps = SH.failure_gaps(states.select("sat_no", "ts", failed.alias("failed")))
    return gaps.join(newest.select("sat_no", "set_id", "source"), "sat_no").select("sat_no", "first_ts", "last_ts", "failed_steps", "set_id", "source")


# Reference statement (DuckDB) of the set history over both tables.
ELEMENT_SET_HISTORY_SQL = "WITH " + VALID_SETS_CTE.replace(
    "FROM element_sets", "FROM (SELECT * FROM element_sets UNION ALL BY NAME SELECT * FROM operator_sets)"
) + r"""
, counted AS (
  SELECT DISTINCT ON (sat_no, epoch_ts) sat_no, epoch_ts, set_id, source, mean_motion_rev_day AS mean_motion, eccentricity
  FROM valid_sets ORDER BY sat_no, epoch_ts, fetched_at DESC, set_id DESC
)
SELECT *, lag(epoch_ts) OVER w AS previous_epoch_ts, mean_motion - lag(mean_motion) OVER w AS mean_motion_change,
  eccentricity - lag(eccentricity) OVER w AS eccentricity_change
FROM counted WINDOW w AS (PARTITION BY sat_no ORDER BY epoch_ts)
"""


def prediction_error_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far element sets drift as they age, measured against the next set of the same object."""
    return SH.error_by_age(SH.errors_of_age(SH.sets_by_epoch(read_table(spark, data_dir, "element_sets"))))
