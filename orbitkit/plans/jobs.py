"""Whole jobs from raw catalog files, and text reports over exported tracks.

Each job frames catalog text, validates it, keeps the newest valid set per
catalog number, propagates on its grid and writes its output with Spark's
writers to a folder under the shared checkpoint folder (or a given path).
The functions of (spark, data_dir) return the written result read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitkit.functions.timefmt import format_instant_utc
from orbitkit.operators import frames as FR
from orbitkit.operators import propagation as PR
from orbitkit.operators import proximity as P
from orbitkit.operators.pair_histories import all_pair_histories
from orbitkit.session import shared_dir, store_table
from orbitkit.sinks import files as FS
from orbitkit.sources import catalog_text as CT
from orbitkit.sources import tracks as TR
from orbitkit.sources.tables import read_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_files")


def file_catalog(files: DataFrame) -> DataFrame:
    """Newest valid set per number from catalog files (latest epoch, later fetch, larger file id)."""
    return CT.catalog_from_files(files)


def invalid_record_count(files: DataFrame) -> DataFrame:
    """Records that fail validation, skipped by every job; one row with the count."""
    from orbitkit.plans.catalog_file_queries import validated_records

    return validated_records(files).agg(F.sum((~F.col("valid")).cast("long")).alias("invalid_records"))


def _ephemeris(spark: SparkSession, cat: DataFrame, start: _dt.datetime, step_sec: int, hours: float) -> DataFrame:
    e = PR.ephemeris_teme(cat, start, step_sec, hours).where("ok")
    return FR.teme_to_earth_fixed(e).select("sat_no", "name", "seq_no", "ts", "x_km", "y_km", "z_km", "speed_km_s")


def text(c: Column) -> Column:
    """A value as report text; null prints as ``null``."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def three_decimals(c: Column) -> Column:
    """A distance with exactly three decimals, rounded half up."""
    return F.format_string("%.3f", F.round(c, 3))


# ---------------------------------------------------------------- whole jobs


def pair_history_run(spark: SparkSession, cat: DataFrame, start: _dt.datetime, step_sec: int, hours: float, out: str) -> DataFrame:
    """Distance history of every object pair on the grid, nearest first, written as JSON to ``out``."""
    e = store_table(_ephemeris(spark, cat, start, step_sec, hours), "ephemeris")
    FS.write_histories(all_pair_histories(e, []), out)
    return FS.read_histories(spark, out, sample_order=("distance_km", "ts"))


def pair_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame, propagate hourly over 2024-01-01, and write each pair's distance history nearest first."""
    out = shared_dir(spark, "pair-history-job")
    files = _files(spark, data_dir)
    invalid_record_count(files).write.parquet(f"{out}-metrics")
    return pair_history_run(spark, file_catalog(files), PR.utc("2024-01-01T00:00:00Z"), 3600, 24, out)


def close_pass_run(spark: SparkSession, cat: DataFrame, at: _dt.datetime, max_km: float, out: str) -> DataFrame:
    """Propagate at one instant, stage one-sample tracks as JSON, read the folder back and report pairs within ``max_km``."""
    e = _ephemeris(spark, cat, at, 3600, 1)
    tracks = TR.nest_tracks(e, ["sat_no", "name"])
    staged = f"{out}/tracks"
    FS.write_tracks(tracks, staged, by_run=False)
    back = FS.read_tracks(spark, staged)
    points = TR.flatten_tracks(back).where(TR.is_finite("x_km") & TR.is_finite("y_km") & TR.is_finite("z_km"))
    passes = P.close_passes(points, ["seq_no"], max_km)
    line = F.concat(
        format_instant_utc(F.col("ts")), F.lit(" "), text(F.col("name_a")), F.lit(" & "), text(F.col("name_b")),
        F.lit(" -> "), F.col("distance_km").cast("string"), F.lit(" km"),
    )
    report = passes.select("sat_a", "sat_b", "name_a", "name_b", "ts", "distance_km", line.alias("line"))
    report = store_table(report, "report")
    FS.write_lines(report, f"{out}/alerts")
    return report


def close_pass_job(spark: SparkSession, data_dir: str, at: str = "2024-01-01T00:00:00Z", max_km: float = 10.0) -> DataFrame:
    """Whole close-pass job at one instant with a 10 km threshold."""
    out = shared_dir(spark, "close-pass-job")
    return close_pass_run(spark, file_catalog(_files(spark, data_dir)), PR.utc(at), max_km, out)


def distance_matrix_run(spark: SparkSession, cat: DataFrame, start: _dt.datetime, step_sec: int, hours: float, out: str) -> DataFrame:
    """Every ordered pair, self-pairs included, at each grid step, with a text line per row.

    The lines are written to ``out``, compressed, as they repeat times and
    names.  The returned rows are not stored besides: they are as many as the
    square of the objects, and are computed from the stored ephemeris when read.
    """
    e = store_table(_ephemeris(spark, cat, start, step_sec, hours), "ephemeris")
    m = P.distance_matrix(e, ["seq_no"], with_names=True)
    line = F.concat(
        format_instant_utc(F.col("ts")), F.lit(" "), text(F.col("name_a")), F.lit("-"), F.col("sat_a").cast("string"),
        F.lit("-> "), text(F.col("name_b")), F.lit("-"), F.col("sat_b").cast("string"),
        F.lit(" time1: "), F.col("seq_no").cast("string"), F.lit(" time2: "), F.col("seq_no").cast("string"),
        F.lit(" km "), F.col("distance_km").cast("string"),
    )
    report = m.select("seq_no", "ts", "sat_a", "name_a", "sat_b", "name_b", "distance_km", line.alias("line"))
    FS.write_lines(report, out, compression="gzip")
    return report


def distance_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance matrix on a four-step quarter-hour grid from 2024-01-01T12:00:15.127Z."""
    out = shared_dir(spark, "distance-matrix-job")
    return distance_matrix_run(spark, file_catalog(_files(spark, data_dir)), PR.utc("2024-01-01T12:00:15.127Z"), 900, 1, out)


def track_export_run(
    spark: SparkSession, cat: DataFrame, start: _dt.datetime, step_sec: int, hours: float, out: str, single_file: bool = False
) -> DataFrame:
    """One nested track per kept object (empty when nothing propagates), written as JSON lines."""
    PR.grid_steps(step_sec, hours)
    e = _ephemeris(spark, cat, start, step_sec, hours)
    samples = TR.nest_tracks(e, ["sat_no"])
    tracks = cat.select("sat_no", "name").join(samples, "sat_no", "left").select(
        "sat_no", "name", F.coalesce("pvt", F.array().cast(TR.SAMPLE_TYPE)).alias("pvt")
    )
    FS.write_tracks(tracks, out, single_file=single_file, by_run=False)
    return FS.read_tracks(spark, out)


def track_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks of every kept object on a four-step quarter-hour grid from 2024-01-01T00:00Z."""
    out = shared_dir(spark, "track-export-job")
    return track_export_run(spark, file_catalog(_files(spark, data_dir)), PR.utc("2024-01-01T00:00:00Z"), 900, 1, out)


def geodetic_lines(df: DataFrame) -> Column:
    """Six report lines: time, name, longitude, latitude, altitude and speed."""
    return F.concat_ws(
        "\n",
        format_instant_utc(F.col("ts")),
        F.concat(F.lit("Name : "), text(F.col("name"))),
        F.concat(F.lit("Lon : "), F.col("lon_rad").cast("string")),
        F.concat(F.lit("Lat : "), F.col("lat_rad").cast("string")),
        F.concat(F.lit("Alt : "), F.col("alt_km").cast("string")),
        F.concat(F.lit("Velocity : "), F.col("speed_km_s").cast("string")),
    )


def state_report_run(spark: SparkSession, cat: DataFrame, at: _dt.datetime, out: str) -> DataFrame:
    """Geodetic state and speed of every kept object at one instant, with a six-line text block each."""
    s = PR.states_at(cat, at).where("ok")
    g = FR.geodetic(FR.teme_to_earth_fixed(s))
    report = g.select("sat_no", "name", "ts", "lon_rad", "lat_rad", "alt_km", "speed_km_s", geodetic_lines(g).alias("report"))
    report = store_table(report, "report")
    FS.write_lines(report, out, column="report")
    return report


def state_report_job(spark: SparkSession, data_dir: str, now: str = "2024-01-22T04:00:00Z") -> DataFrame:
    """State report at ``now`` minus 21 days 4 hours."""
    at = PR.utc(now) - _dt.timedelta(days=21, hours=4)  # the report instant: now minus 21 days 4 hours
    out = shared_dir(spark, "state-report-job")
    return state_report_run(spark, file_catalog(_files(spark, data_dir)), at, out)


def run_request(spark: SparkSession, cat: DataFrame, job: str, start: _dt.datetime, step_sec: int, hours: int, max_km, out: str) -> int:
    """Run one validated job request against a catalog into ``out``; returns the rows written."""
    if start.tzinfo is None:
        start = start.replace(tzinfo=_dt.timezone.utc)
    written = out
    if job == "pair_history":
        pair_history_run(spark, cat, start, step_sec, hours, out)
    elif job == "close_passes":
        close_pass_run(spark, cat, start, float(max_km), out)
        written = f"{out}/alerts"
    elif job == "track_export":
        track_export_run(spark, cat, start, step_sec, hours, out)
    elif job == "distance_matrix":
        distance_matrix_run(spark, cat, start, step_sec, hours, out)
    elif job == "state_report":
        state_report_run(spark, cat, start, out)
    else:
        raise ValueError(f"unknown job {job}")
    return spark.read.text(written).count()


# ---------------------------------------------------------------- track reports


def _points(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    t = read_table(spark, data_dir, "tracks")
    if run is not None:
        t = TR.lines_of_run(t, run)
    return TR.track_points(t)


def matrix_report(spark: SparkSession, data_dir: str, run: str = "tracks/run-04") -> DataFrame:
    """One text line per ordered pair and step of one export run, distance with three decimals."""
    m = P.distance_matrix(_points(spark, data_dir, run), ["seq_no"], with_names=True)
    line = F.concat(
        format_instant_utc(F.col("ts")), F.lit(" "), text(F.col("name_a")), F.lit("-"), F.col("sat_a").cast("string"),
        F.lit("-> "), text(F.col("name_b")), F.lit("-"), F.col("sat_b").cast("string"),
        F.lit(" time1: "), F.col("seq_no").cast("string"), F.lit(" time2: "), F.col("seq_no").cast("string"),
        F.lit(" km "), three_decimals(F.col("distance_km")),
    )
    report = m.select("seq_no", "sat_a", "sat_b", line.alias("line"))
    return report


def close_pass_report(spark: SparkSession, data_dir: str, max_km: float = 10.0) -> DataFrame:
    """One alert line per close pass within ``max_km`` in the export runs, written as text."""
    c = P.close_passes(_points(spark, data_dir), ["run", "seq_no"], max_km)
    line = F.concat(
        format_instant_utc(F.col("ts")), F.lit(" "), text(F.col("name_a")), F.lit(" & "), text(F.col("name_b")),
        F.lit(" -> "), three_decimals(F.col("distance_km")), F.lit(" km"),
    )
    report = c.select("run", "seq_no", "sat_a", "sat_b", line.alias("line"))
    out = shared_dir(spark, "close-pass-report")
    report = store_table(report, "report")
    FS.write_lines(report, out)
    return report


def geodetic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geodetic position and speed at the first sample of each run, with a six-line block."""
    s = TR.track_points(read_table(spark, data_dir, "tracks")).where(F.col("seq_no") == 0)
    g = FR.geodetic(s)
    return g.select("run", "sat_no", "lon_rad", "lat_rad", "alt_km", "speed_km_s", geodetic_lines(g).alias("report"))


def write_tracks(spark: SparkSession, data_dir: str, single_file: bool = False) -> DataFrame:
    """Write the kept tracks as JSON lines, one folder per run, and read the folder back."""
    kept = TR.latest_tracks(read_table(spark, data_dir, "tracks")).select("run", "sat_no", "name", "pvt")
    out = shared_dir(spark, "tracks-export")
    FS.write_tracks(kept, out, single_file=single_file)
    return FS.read_tracks(spark, out)
