"""Streaming ingest jobs: element sets, catalog files, track lines and history lines.

Each job reads its table as a stream and handles micro-batches with
``foreachBatch``.  Every table write is keyed and idempotent (anti-join
appends or max-by merges), so a batch replayed after a restart changes
nothing, and the final tables equal the batch jobs over the whole input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitkit.operators import catalog as C
from orbitkit.operators import proximity as P
from orbitkit.session import shared_dir
from orbitkit.sinks.tables import append_new, merge_latest, read_current, read_if_exists
from orbitkit.sources import catalog_text as CT
from orbitkit.sources import histories as H
from orbitkit.sources import tracks as TR
from orbitkit.streaming.sources import table_stream


def _run(stream: DataFrame, handle, checkpoint: str) -> None:
    q = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ---------------------------------------------------------------- element sets


def catalog_upsert_handler(root: str):
    """Per batch: quarantine invalid sets, merge the newest valid set per number into the catalog table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = C.decode_elements(batch).persist()
        try:
            bad = decoded.where(~F.col("valid")).select("set_id", "source", "fetched_at", "line0", "line1", "line2", "reason")
            append_new(bad, os.path.join(root, "quarantine"), ["set_id"])
            latest = C.latest_valid(
                decoded.withColumn("line1", F.regexp_replace("line1", r"\s+$", "")).withColumn("line2", F.regexp_replace("line2", r"\s+$", "")),
                ["epoch_ts", "fetched_at", "set_id"],
                ["set_id", "name", "epoch_ts", "fetched_at", "line1", "line2"],
            )
            merge_latest(latest, os.path.join(root, "catalog"), ["sat_no"], ["epoch_ts", "fetched_at", "set_id"])
        finally:
            decoded.unpersist()

    return handle


def streaming_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream delivered sets into a current-catalog table keyed by catalog number; the final table."""
    root = shared_dir(spark, "stream-catalog")
    _run(table_stream(spark, data_dir, "element_sets"), catalog_upsert_handler(root), os.path.join(root, "checkpoint"))
    return read_current(spark, os.path.join(root, "catalog")).select("sat_no", "set_id", "epoch_ts", "fetched_at")


# ---------------------------------------------------------------- catalog files


def file_ingest_handler(root: str):
    """Per batch: skip files already ingested, frame and validate, append valid and quarantined records."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen_path = os.path.join(root, "files")
        files = batch.dropDuplicates(["file_id"])
        seen = read_if_exists(spark, seen_path)
        if seen is not None:
            files = files.join(seen.select("file_id"), "file_id", "left_anti")
        decoded = CT.validate_records(CT.frame_records(files.select("file_id", "content"))).persist()
        try:
            append_new(
                decoded.where("valid").select("file_id", "record_no", "sat_no", "name", "epoch_ts", "line0", "line1", "line2"),
                os.path.join(root, "elements"), ["file_id", "record_no"],
            )
            append_new(
                decoded.where(~F.col("valid")).select("file_id", "record_no", "sat_no", "line0", "line1", "line2", F.col("reason").alias("error")),
                os.path.join(root, "quarantine"), ["file_id", "record_no"],
            )
            append_new(files.select("file_id", "file_name", "fetched_at"), seen_path, ["file_id"])
        finally:
            decoded.unpersist()

    return handle


def streaming_catalog_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream catalog files into the elements and quarantine tables; one row per file and record."""
    root = shared_dir(spark, "stream-files")
    _run(table_stream(spark, data_dir, "catalog_files"), file_ingest_handler(root), os.path.join(root, "checkpoint"))
    good = spark.read.parquet(os.path.join(root, "elements")).select("file_id", "record_no", "sat_no", F.lit(True).alias("valid"))
    bad = read_if_exists(spark, os.path.join(root, "quarantine"))
    if bad is None:
        return good
    return good.unionByName(bad.select("file_id", "record_no", "sat_no", F.lit(False).alias("valid")))


# ---------------------------------------------------------------- track lines


def close_pass_alert_handler(root: str, max_km: float):
    """Per batch: merge usable lines into the current-tracks table, then recompute alerts of the touched runs.

    Alerts are stored partitioned by run and each touched run's partition is
    overwritten, so alerts of a replaced line disappear.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = TR.parse_track_lines(batch).where("usable").select("run", "sat_no", "line_id", "written_at", "name", "pvt")
        current_root = os.path.join(root, "current")
        merge_latest(lines, current_root, ["run", "sat_no"], ["written_at", "line_id"])
        touched = lines.select("run").distinct()
        current = read_current(spark, current_root).join(touched, "run", "left_semi")
        pts = TR.flatten_tracks(current.select("run", "sat_no", "name", TR.typed_samples(F.col("pvt")).alias("pvt")))
        pts = pts.where(TR.is_finite("x_km") & TR.is_finite("y_km") & TR.is_finite("z_km"))
        alerts = P.close_passes(pts, ["run", "seq_no"], max_km, with_names=False).select(
            "run", "seq_no", "sat_a", "sat_b", "distance_km"
        )
        empty_runs = touched.join(alerts.select("run").distinct(), "run", "left_anti")
        marker = empty_runs.select(
            "run", F.lit(None).cast("int").alias("seq_no"), F.lit(None).cast("int").alias("sat_a"),
            F.lit(None).cast("int").alias("sat_b"), F.lit(None).cast("double").alias("distance_km"),
        )
        (
            alerts.unionByName(marker).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(os.path.join(root, "alerts"))
        )

    return handle


def streaming_close_pass_alerts(spark: SparkSession, data_dir: str, max_km: float = 10.0) -> DataFrame:
    """Stream track lines; the final table of current close passes within ``max_km`` per run and step."""
    root = shared_dir(spark, "stream-alerts")
    _run(table_stream(spark, data_dir, "tracks"), close_pass_alert_handler(root, max_km), os.path.join(root, "checkpoint"))
    alerts = spark.read.parquet(os.path.join(root, "alerts")).where(F.col("sat_a").isNotNull())
    return alerts.select("run", "seq_no", "sat_a", "sat_b", "distance_km")


# ---------------------------------------------------------------- history lines


def history_merge_handler(root: str):
    """Per batch: set aside lines that do not parse, and merge samples per pair and instant.

    The merge keeps one sample per pair and instant, so lines that arrive
    again, in a later batch or a replayed one, change nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = H.parse_history_lines(batch.dropDuplicates(["line_id"])).persist()
        try:
            append_new(parsed.where(~F.col("parsed")).select("line_id", "file_name", "value"), os.path.join(root, "unparsed"), ["line_id"])
            good = parsed.where("parsed").select("line_id", "sat_a", "sat_b", "samples")
            samples = H.history_samples(good)
            # Smaller distance wins; NaN ranks below every number.
            rank = F.when(F.isnan("distance_km"), F.lit(float("-inf"))).otherwise(-F.col("distance_km"))
            merge_latest(samples.withColumn("_rank", rank), os.path.join(root, "samples"), ["sat_a", "sat_b", "ts"], ["_rank"])
        finally:
            parsed.unpersist()

    return handle


def unparsed_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """(file_name, lines) for the lines that :func:`history_merge_handler` has set aside."""
    unparsed = read_if_exists(spark, os.path.join(root, "unparsed"))
    if unparsed is None:
        return spark.createDataFrame([], "file_name string, lines long")
    return unparsed.groupBy("file_name").agg(F.count("*").alias("lines"))


def streaming_history_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream history lines; the final merged history per unordered pair, nearest first, NaN last.

    Lines that don't parse are set aside in ``root/unparsed``, and their
    numbers by file are stored in ``root/unparsed-counts`` when the stream ends.
    """
    root = root or shared_dir(spark, "stream-histories")
    _run(table_stream(spark, data_dir, "pair_history_lines"), history_merge_handler(root), os.path.join(root, "checkpoint"))
    unparsed_line_counts(spark, root).write.mode("overwrite").parquet(os.path.join(root, "unparsed-counts"))
    samples = read_current(spark, os.path.join(root, "samples"))
    return samples.groupBy("sat_a", "sat_b").agg(F.array_sort(F.collect_list(F.struct("distance_km", "ts"))).alias("samples"))
