"""Percentiles of pair distances against all sorted distances.  All positions are made up."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F

from orbitkit.operators import distance_quantiles as Q

KEYS = ["run", "seq_no"]


@pytest.fixture(scope="module")
def points(spark):
    """Two steps of 60 objects with a repeated sample, one of them of a run without a name, a step with one object and one with two."""
    rows = spark.range(120).select(F.expr("if(id % 2 = 0, 'run', null)").alias("run"), (F.col("id") % 2).cast("int").alias("seq_no"), (F.col("id") / 2).cast("int").alias("sat_no"))
    rows = rows.unionByName(rows.where("sat_no = 3")).unionByName(rows.where("sat_no < 1 and run = 'run'").withColumn("seq_no", F.lit(7)))
    rows = rows.unionByName(rows.where("sat_no < 2 and run = 'run' and seq_no = 0").withColumn("seq_no", F.lit(8)))
    place = [(F.pmod(F.xxhash64("sat_no", "seq_no", F.lit(axis)), F.lit(5000)) * 1.1).alias(axis) for axis in ("x_km", "y_km", "z_km")]
    return rows.select("*", *place).localCheckpoint()


def distances(points) -> dict:
    found = {}
    for p, q in itertools.combinations(points.collect(), 2):
        if (p.run, p.seq_no) == (q.run, q.seq_no) and p.sat_no != q.sat_no:
            found.setdefault((p.run, p.seq_no), []).append(math.dist(p[3:], q[3:]))
    return {k: sorted(v) for k, v in found.items()}


@pytest.mark.parametrize("block", [2048, 20])
def test_few_pairs_give_exact_ranks(points, monkeypatch, block):
    monkeypatch.setattr(Q, "BLOCK_OBJECTS", block)
    found = {(r.run, r.seq_no): tuple(r)[2:] for r in Q.pair_distance_quantiles(points, KEYS).collect()}
    expected = distances(points)
    assert found.keys() == expected.keys() and len(found) == 3
    for key, every in expected.items():
        percentiles = [every[math.ceil(len(every) * p / 100) - 1] for p in (1, 50, 99)]
        assert found[key] == pytest.approx((len(every), *percentiles), rel=1e-12)


def test_summaries_keep_ranks(points, monkeypatch):
    """Summaries of several stretches together: no rank is wrong by more than the distances that one entry of each stands for."""
    monkeypatch.setattr(Q, "PAIRS", 1000)
    monkeypatch.setattr(Q, "SUMMARY", 100)
    step = points.where("run = 'run' and seq_no = 0")
    every = distances(step)["run", 0]
    table = step.select("sat_no", *Q.AXES, *[F.lit(0).alias(c) for c in ("block", "left", "right")]).toArrow()
    summaries = list(Q.summaries_of_blocks(table))
    assert len(summaries) > 3 and all(len(distance) <= 100 for distance, _ in summaries)
    merged = sorted((d, int(n)) for distance, count in summaries for d, n in zip(distance, count, strict=True))
    allowed = sum(max(count) for _, count in summaries)
    ranks = itertools.accumulate(n for _, n in merged)
    assert sum(n for _, n in merged) == len(every)
    for (distance, _), rank in zip(merged, ranks, strict=True):
        assert every[rank - 1] - 1e-9 <= distance <= every[min(rank + allowed, len(every)) - 1] + 1e-9


def test_pairs_are_not_joined(points):
    plan = Q.pair_distance_quantiles(points, KEYS)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "FlatMapGroupsInArrow" in plan
