"""Keyed tables: upserts rewrite only the buckets they touch."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from orbitkit.plans.track_queries import kept_tracks, upsert_tracks


def files(folder: str) -> dict[str, float]:
    return {os.path.join(at, n): os.path.getmtime(os.path.join(at, n)) for at, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


def test_tracks_in_any_order(spark, scratch):
    """Exports that arrive late or again change nothing that is newer."""

    def line(line_id: int, run: str, sat_no: int, written: int, samples: int):
        value = json.dumps({"satelliteNumber": sat_no, "name": "X", "pvt": [{"seqNo": i} for i in range(samples)]})
        return line_id, f"tracks/{run}/part-0", written, value

    first = [line(1, "a", 7, 50, 3), line(1, "a", 7, 50, 3), line(2, "b", 7, 10, 1), (9, "tracks/a/part-0", 99, "{")]
    second = [line(3, "a", 7, 40, 2), line(2, "b", 7, 10, 1), line(4, "b", 7, 10, 4)]
    for batch in (first, second, second):
        rows = spark.createDataFrame(batch, "line_id long, file_name string, written long, value string")
        upsert_tracks(rows.withColumn("written_at", F.timestamp_seconds("written")).drop("written"), scratch)
    found = kept_tracks(spark, scratch).select("run", "sat_no", "line_id", "samples", "replaced")
    assert sorted(map(tuple, found.collect())) == [("tracks/a", 7, 1, 3, 1), ("tracks/b", 7, 4, 4, 1)]
