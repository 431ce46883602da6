"""Queries over pair-distance history lines: read back, merge, deduplicate and write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitkit.functions.timefmt import format_instant_utc
from orbitkit.session import shared_dir, store_table
from orbitkit.sinks import files as FS
from orbitkit.sources import histories as H
from orbitkit.sources.tables import read_table


def history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_history_lines")


def history_report(histories: DataFrame) -> DataFrame:
    """Add ``report``: a header per pair, then one line per sample, time in UTC."""
    lines = F.transform(
        "samples",
        lambda s: F.concat(F.lit("t : "), format_instant_utc(s["ts"]), F.lit(" km: "), s["distance_km"].cast("string")),
    )
    header = F.concat(F.lit("satno1 : "), F.col("sat_a").cast("string"), F.lit(" satno2 : "), F.col("sat_b").cast("string"))
    return histories.withColumn("report", F.array_join(F.concat(F.array(header), lines), "\n"))


def history_reader_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fully parsed history line with its ids in written order, samples and text report.

    The counts of lines that parse and that do not are recorded in an
    intake metrics table, and the reports are written as text, both under
    the shared folder.
    """
    lines = history_lines(spark, data_dir)
    history_parse_counts(lines).write.parquet(shared_dir(spark, "history-reader-metrics"))
    report = history_report(H.read_histories(lines))
    report = store_table(report, "report")
    FS.write_lines(report, shared_dir(spark, "history-reports"), column="report")
    return report


def history_parse_counts(lines: DataFrame) -> DataFrame:
    """Distinct lines that parse and that do not, for intake monitoring."""
    parsed = H.parse_history_lines(lines.dropDuplicates(["line_id"]))
    return parsed.agg(
        F.sum(F.col("parsed").cast("long")).alias("parsed"), F.sum((~F.col("parsed")).cast("long")).alias("unparsed")
    )


def merge_pair_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged history per unordered pair, nearest first, written as JSON and read back."""
    merged = H.merge_histories(H.read_histories(history_lines(spark, data_dir)))
    path = shared_dir(spark, "merged-histories")
    FS.write_histories(merged.select("sat_a", "sat_b", "samples"), path)
    back = FS.read_histories(spark, path, sample_order=("distance_km", "ts"))
    return back.select("sat_a", "sat_b", "samples", F.size("samples").cast("int").alias("n_samples"))


def distinct_pair_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """History samples with (a, b) and (b, a) at one instant as one row: least distance, copies."""
    return H.distinct_pair_samples(H.read_histories(history_lines(spark, data_dir)))


def write_pair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each parsed history line as a JSON object with named fields and read the folder back."""
    h = H.read_histories(history_lines(spark, data_dir))
    path = shared_dir(spark, "pair-histories")
    FS.write_histories(h, path)
    return FS.read_histories(spark, path, with_line_id=True)
