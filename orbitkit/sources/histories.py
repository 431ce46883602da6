"""Pair-distance history lines in either of their two layouts.

JSON layout: ``{"_1":{"_1":a,"_2":b},"_2":[{"_1":time,"_2":km},...]}``.
Tuple text:  ``((a,b),[(time,km), (time,km)])`` with Java-style numbers
such as ``1.0E-4`` and ``NaN``.  A line counts only when it parses fully in
one layout: both ids, and a time and a number for every sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitkit.functions.timefmt import parse_instant

JSON_SCHEMA = T.StructType(
    [
        T.StructField("_1", T.StructType([T.StructField("_1", T.IntegerType()), T.StructField("_2", T.IntegerType())])),
        T.StructField(
            "_2",
            T.ArrayType(T.StructType([T.StructField("_1", T.StringType()), T.StructField("_2", T.DoubleType())])),
        ),
    ]
)

NUMBER = r"[+-]?(?:\d+\.?\d*(?:[eE][+-]?\d+)?|\.\d+(?:[eE][+-]?\d+)?|NaN|Infinity)"
SAMPLE = r"\(\s*([^,()\s]+)\s*,\s*(" + NUMBER + r")\s*\)"
TUPLE_LINE = r"^\s*\(\(\s*(-?\d+)\s*,\s*(-?\d+)\s*\)\s*,\s*\[(.*)\]\s*\)\s*$"
TUPLE_SAMPLES = r"^\s*(?:" + SAMPLE + r"(?:\s*,\s*" + SAMPLE + r")*)?\s*$"

SAMPLES_TYPE = "array<struct<ts:timestamp,distance_km:double>>"


def _all(arr, pred):
    return F.coalesce(F.forall(arr, pred), F.lit(False))


def parse_history_lines(lines: DataFrame) -> DataFrame:
    """Each line with ``parsed`` (true when one layout fully parses), ids as written and typed samples."""
    js = F.from_json(F.col("value"), JSON_SCHEMA, {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"})
    text = F.col("value")
    body = F.regexp_extract(text, TUPLE_LINE, 3)
    tuple_ok = text.rlike(TUPLE_LINE) & body.rlike(TUPLE_SAMPLES)
    times = F.regexp_extract_all(body, F.lit(SAMPLE), 1)
    kms = F.regexp_extract_all(body, F.lit(SAMPLE), 2)
    tuple_samples = F.zip_with(
        times, kms, lambda t, k: F.struct(parse_instant(t).alias("ts"), k.try_cast("double").alias("distance_km"))
    )
    json_samples = F.transform(
        F.col("_j._2"), lambda s: F.struct(parse_instant(s["_1"]).alias("ts"), s["_2"].alias("distance_km"))
    )
    staged = lines.select(
        "*",
        js.alias("_j"),
        tuple_ok.alias("_tuple_ok"),
        F.regexp_extract(text, TUPLE_LINE, 1).try_cast("int").alias("_ta"),
        F.regexp_extract(text, TUPLE_LINE, 2).try_cast("int").alias("_tb"),
    )
    json_shape = (
        F.col("_j").isNotNull() & F.col("_j._1._1").isNotNull() & F.col("_j._1._2").isNotNull() & F.col("_j._2").isNotNull()
    )
    is_tuple = F.col("_tuple_ok")
    sat_a = F.when(is_tuple, F.col("_ta")).when(json_shape, F.col("_j._1._1"))
    sat_b = F.when(is_tuple, F.col("_tb")).when(json_shape, F.col("_j._1._2"))
    samples = F.when(is_tuple, tuple_samples).when(json_shape, json_samples).cast(SAMPLES_TYPE)
    out = staged.select(
        *[c for c in lines.columns],
        sat_a.alias("sat_a"),
        sat_b.alias("sat_b"),
        samples.alias("samples"),
    )
    complete = (
        F.col("sat_a").isNotNull()
        & F.col("sat_b").isNotNull()
        & _all(F.col("samples"), lambda s: s["ts"].isNotNull() & s["distance_km"].isNotNull())
    )
    return out.withColumn("parsed", F.coalesce(complete, F.lit(False)))


def read_history_folder(spark, path: str) -> DataFrame:
    """Every line of every part file under ``path`` as rows of (line_id, file_name, value).

    Line ids hash the file name, the split start and the row position, so
    they are unique within a read and repeat while the files and the split
    size stay the same.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    line_id = F.xxhash64("file_name", "_block", "_pos")
    return raw.select(line_id.alias("line_id"), "file_name", "value")


def read_histories(lines: DataFrame) -> DataFrame:
    """Fully parsed lines, each ``line_id`` once: line_id, sat_a, sat_b, samples in written order."""
    parsed = parse_history_lines(lines.dropDuplicates(["line_id"]))
    return parsed.where("parsed").select("line_id", "sat_a", "sat_b", "samples")


def history_samples(histories: DataFrame) -> DataFrame:
    """One row per sample of unordered pairs: sat_a = least, sat_b = greatest; a = b dropped."""
    pairs = histories.where(F.col("sat_a") != F.col("sat_b")).select(
        F.least("sat_a", "sat_b").alias("sat_a"),
        F.greatest("sat_a", "sat_b").alias("sat_b"),
        F.explode("samples").alias("s"),
    )
    return pairs.select("sat_a", "sat_b", F.col("s.ts").alias("ts"), F.col("s.distance_km").alias("distance_km"))


def merge_histories(histories: DataFrame) -> DataFrame:
    """One history per unordered pair: per instant the least distance (NaN above any number),
    sorted by distance then time with NaN last.

    Two keyed aggregations: first per (pair, instant), which collapses
    repeated samples map-side, then per pair.
    """
    samples = history_samples(histories)
    per_instant = samples.groupBy("sat_a", "sat_b", "ts").agg(F.min("distance_km").alias("distance_km"))
    merged = per_instant.groupBy("sat_a", "sat_b").agg(
        F.array_sort(F.collect_list(F.struct("distance_km", "ts"))).alias("samples")
    )
    return merged.select("sat_a", "sat_b", "samples", F.size("samples").cast("int").alias("n_samples"))


def distinct_pair_samples(histories: DataFrame) -> DataFrame:
    """Samples with (a, b) and (b, a) at one instant as one row; least distance and copy count."""
    samples = history_samples(histories).where(~F.isnan("distance_km"))
    return samples.groupBy("sat_a", "sat_b", "ts").agg(
        F.min("distance_km").alias("distance_km"), F.count("*").alias("copies")
    )
