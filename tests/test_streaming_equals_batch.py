"""Each streaming ingest ends with the same table as its batch job over the whole input."""

from __future__ import annotations


import os

import pytest
from pyspark.sql import functions as F
from orbitkit.plans import catalog_queries as catalog
from orbitkit.plans import history_queries as histories
from orbitkit.plans import track_queries as tracks
from orbitkit.streaming import ingest as S


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_alerts_equal_batch_close_passes(spark, sf001):
    cols = ["run", "seq_no", "sat_a", "sat_b"]
    assert _rows(S.streaming_close_pass_alerts(spark, sf001), cols) == _rows(tracks.close_passes(spark, sf001), cols)


def test_streaming_catalog_equals_upsert(spark, sf001):
    cols = ["sat_no", "set_id", "epoch_ts", "fetched_at"]
    assert _rows(S.streaming_catalog_upsert(spark, sf001), cols) == _rows(catalog.current_catalog_upsert(spark, sf001), cols)


def test_streaming_history_merge_equals_batch(spark, sf001):
    def norm(df):
        return sorted(
            (r.sat_a, r.sat_b, tuple(("NaN" if d != d else round(d, 12), t) for d, t in r.samples))
            for r in df.select("sat_a", "sat_b", F.col("samples")).collect()
        )

    assert norm(S.streaming_history_merge(spark, sf001)) == norm(histories.merge_pair_histories(spark, sf001))


def _batches(spark, data_dir, table, key):
    rows = spark.read.parquet(f"{data_dir}/{table}.parquet")
    return [rows.where(F.col(key) % 3 == k) for k in range(3)]
