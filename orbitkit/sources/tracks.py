"""Exported track files (JSON lines) as typed DataFrames.

A track line is ``{"satelliteNumber":int,"name":str,"pvt":[{"seqNo","x","y","z","velocity","time"}]}``.
Lines are parsed with ``from_json`` against a fixed schema (bare ``NaN`` is
accepted); blank, truncated or otherwise malformed lines are not usable.
When an object is exported twice in one run, the line written last wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitkit.functions.timefmt import parse_instant

PVT_SCHEMA = T.StructType(
    [
        T.StructField("seqNo", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
        T.StructField("velocity", T.DoubleType()),
        T.StructField("time", T.StringType()),
    ]
)

TRACK_SCHEMA = T.StructType(
    [
        T.StructField("satelliteNumber", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("pvt", T.ArrayType(PVT_SCHEMA)),
    ]
)

JSON_OPTIONS = {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"}

SAMPLE_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("seq_no", T.IntegerType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("x_km", T.DoubleType()),
            T.StructField("y_km", T.DoubleType()),
            T.StructField("z_km", T.DoubleType()),
            T.StructField("speed_km_s", T.DoubleType()),
        ]
    )
)


def run_of(file_name):
    """Export run of a file: its path up to the second '/', e.g. ``tracks/run-03``."""
    return F.substring_index(file_name, "/", 2)


def lines_of_run(tracks: DataFrame, run: str) -> DataFrame:
    """Track lines of one export run.

    The prefix test on ``file_name`` reaches the Parquet scan as a pushed
    filter; the exact run comparison follows it.
    """
    return tracks.where(F.col("file_name").startswith(run + "/") & (run_of(F.col("file_name")) == run))


def parse_track_lines(tracks: DataFrame) -> DataFrame:
    """Every line with ``run``, ``usable`` and the decoded ``sat_no``, ``name`` and ``pvt``."""
    rec = F.from_json(F.col("value"), TRACK_SCHEMA, JSON_OPTIONS)
    parsed = tracks.select("line_id", "file_name", "written_at", run_of(F.col("file_name")).alias("run"), rec.alias("_r"))
    usable = F.col("_r").isNotNull() & F.col("_r.satelliteNumber").isNotNull() & F.col("_r.pvt").isNotNull()
    return parsed.select(
        "line_id", "run", "written_at",
        F.coalesce(usable, F.lit(False)).alias("usable"),
        F.col("_r.satelliteNumber").alias("sat_no"),
        F.col("_r.name").alias("name"),
        F.col("_r.pvt").alias("pvt"),
    )


def typed_samples(pvt):
    """Raw pvt elements as typed samples sorted by step."""
    arr = F.transform(
        pvt,
        lambda e: F.struct(
            e["seqNo"].alias("seq_no"),
            parse_instant(e["time"]).alias("ts"),
            e["x"].alias("x_km"),
            e["y"].alias("y_km"),
            e["z"].alias("z_km"),
            e["velocity"].alias("speed_km_s"),
        ),
    )
    return F.array_sort(arr)


def latest_tracks(tracks: DataFrame) -> DataFrame:
    """Per run and object, the usable line written last (ties: the larger line_id).

    One keyed aggregation; ``max_by`` combines on the map side, so repeated
    exports of a busy object never gather into one task.  ``replaced``
    counts the other distinct usable lines of the same run and object.
    """
    lines = parse_track_lines(tracks).where("usable")
    winner = F.max_by(F.struct("line_id", "written_at", "name", "pvt"), F.struct("written_at", "line_id"))
    agg = lines.groupBy("run", "sat_no").agg(
        winner.alias("_w"),
        F.count_distinct("line_id").alias("_lines"),
    )
    return agg.select(
        "run", "sat_no",
        F.col("_w.line_id").alias("line_id"),
        F.col("_w.written_at").alias("written_at"),
        F.col("_w.name").alias("name"),
        typed_samples(F.col("_w.pvt")).alias("pvt"),
        (F.col("_lines") - 1).alias("replaced"),
    )


def nest_tracks(samples: DataFrame, keys: list[str]) -> DataFrame:
    """Collect flat samples into one track per ``keys``, samples sorted by step.

    The inverse of :func:`flatten_tracks`.  A track is one object's samples
    of one grid, bounded by the grid's step count.
    """
    sample = F.struct("seq_no", "ts", "x_km", "y_km", "z_km", "speed_km_s")
    return samples.groupBy(*keys).agg(F.array_sort(F.collect_list(sample)).alias("pvt"))


def flatten_tracks(nested: DataFrame) -> DataFrame:
    """One row per sample of nested tracks: run, sat_no, name, seq_no, ts, x, y, z, speed."""
    keys = [c for c in ("run", "sat_no", "name") if c in nested.columns]
    return nested.select(*keys, F.inline("pvt"))


def track_samples(tracks: DataFrame) -> DataFrame:
    """Flat ephemeris of the kept track lines, NaN values kept."""
    return flatten_tracks(latest_tracks(tracks).select("run", "sat_no", "name", "pvt"))


def track_points(tracks: DataFrame) -> DataFrame:
    """Samples with finite x, y and z: the input of every distance operator."""
    s = track_samples(tracks)
    return s.where(is_finite("x_km") & is_finite("y_km") & is_finite("z_km"))


def is_finite(col_name: str):
    c = F.col(col_name)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
