"""Whole jobs that start from catalog text files at a path and write to paths that the caller gives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitkit.operators import frames as FR
from orbitkit.operators import propagation as PR
from orbitkit.operators import proximity as P
from orbitkit.operators.catalog import decode_elements, latest_valid
from orbitkit.plans.catalog_file_queries import TYPED_COLUMNS
from orbitkit.session import store_table
from orbitkit.sinks import files as FS
from orbitkit.sinks.tables import append_new
from orbitkit.sources.catalog_lines import read_catalog_records


def near_pair_histories(points: DataFrame, max_km: float) -> DataFrame:
    """Distance history of each pair that comes within ``max_km`` at some instant, nearest sample first.

    ``points`` is a stored ephemeris.  Only pairs found by the radius join
    are followed through the grid; their samples beyond ``max_km`` count too.
    """
    near = P.close_passes(points, ["seq_no"], max_km, with_names=False).select("sat_a", "sat_b").distinct()
    place = F.struct("x_km", "y_km", "z_km")
    a = points.select(F.col("sat_no").alias("sat_a"), "seq_no", "ts", place.alias("a"))
    b = points.select(F.col("sat_no").alias("sat_b"), "seq_no", place.alias("b"))
    samples = near.join(a, "sat_a").join(b, ["sat_b", "seq_no"])
    return P.pair_history(samples.select("sat_a", "sat_b", "ts", P.distance_km("a", "b").alias("distance_km")), [])


def near_pair_history(
    spark: SparkSession, catalog_path: str, output_path: str, start: dt.datetime, step_sec: int = 3600, hours: float = 24, max_km: float = 200.0
) -> DataFrame:
    """Histories of all pairs that come near each other, from a folder of catalog files named by number.

    The newest valid set of each object counts: latest epoch, then larger
    file number, then later position in the file.  One JSON object per pair
    goes to ``output_path`` and the number of records that fail validation
    to ``output_path`` with ``-metrics`` appended; neither may exist yet.
    """
    number = F.regexp_extract("file_name", r"(\d+)(\.[^/.]*)?$", 1).try_cast("long")
    decoded = decode_elements(read_catalog_records(spark, catalog_path).withColumn("file_no", number))
    keep = ["valid", "sat_no", "file_no", "record_no", *PR.ELEMENT_INPUTS]
    decoded = store_table(decoded.select(*keep), "decoded-records")
    decoded.agg(F.count_if(~F.col("valid")).alias("invalid_records")).write.parquet(f"{output_path}-metrics")
    newest = latest_valid(decoded, ["epoch_ts", "file_no", "record_no"], PR.ELEMENT_INPUTS)
    states = PR.ephemeris_teme(newest, start, step_sec, hours).where("ok")
    points = store_table(FR.teme_to_earth_fixed(states).select("sat_no", "seq_no", "ts", "x_km", "y_km", "z_km"), "ephemeris")
    FS.write_histories(near_pair_histories(points, max_km), output_path)
    return FS.read_histories(spark, output_path, sample_order=("distance_km", "ts"))


def ingest_catalog_text(spark: SparkSession, path: str, elements_path: str, quarantine_path: str) -> DataFrame:
    """Ingest catalog text of any size, record by record: record_no, sat_no, name and valid of each.

    Valid records go to the typed elements table and the others, with the
    first check they fail, to quarantine.  Keys are (file_name, record_no);
    a rerun over the same files appends nothing.
    """
    decoded = store_table(decode_elements(read_catalog_records(spark, path)), "decoded-records")
    keys = ["file_name", "record_no"]
    typed = [c for c in TYPED_COLUMNS if c not in ("file_id", "record_no")]
    append_new(decoded.where("valid").select(*keys, *typed), elements_path, keys)
    lines = ["sat_no", "name", "line0", "line1", "line2"]
    append_new(decoded.where("not valid").select(*keys, *lines, F.col("reason").alias("error")), quarantine_path, keys)
    good = spark.read.parquet(elements_path).select("record_no", "sat_no", "name", F.lit(True).alias("valid"))
    return good.unionByName(spark.read.parquet(quarantine_path).select("record_no", "sat_no", "name", F.lit(False).alias("valid")))
