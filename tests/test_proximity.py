"""Pair joins on an exact point cloud derived from ``part`` and ``nation``.

Coordinates are multiples of 1/8 km, so squared distances are exact and a
NumPy brute force gives the exact answer.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from orbitkit.operators import proximity as P
from orbitkit.sources.tables import read_table

CLOUD_SQL = """
SELECT CAST(k + 1 AS INT) AS sat_no, name, CAST(s AS INT) AS seq_no,
  CAST((k * k * 7919 + k * 104729 * (s + 1)) % 8009 - 4004 AS DOUBLE) / 8 AS x_km,
  CAST((k * k * 6857 + k * 224737 * (s + 2)) % 8011 - 4005 AS DOUBLE) / 8 AS y_km,
  CAST((k * k * 5279 + k * 350377 * (s + 3)) % 8017 - 4008 AS DOUBLE) / 8 AS z_km,
  TIMESTAMP '2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, CAST(s AS INT), 0, 0) AS ts
FROM (SELECT CAST(p_partkey AS BIGINT) AS k, upper(p_name) AS name FROM part) p
CROSS JOIN (SELECT CAST(n_nationkey AS BIGINT) AS s FROM nation WHERE n_nationkey < 24) g
"""


@pytest.fixture(scope="module")
def cloud(spark, sf0001):
    read_table(spark, sf0001, "part").createOrReplaceTempView("part")
    read_table(spark, sf0001, "nation").createOrReplaceTempView("nation")
    path = os.path.join(tempfile.mkdtemp(prefix="orbitkit-cloud-"), "cloud")
    spark.sql(CLOUD_SQL).write.parquet(path)
    return spark.read.parquet(path)


def brute(cloud_pdf, max_km=None):
    out = []
    for s, g in cloud_pdf.groupby("seq_no"):
        ids = g["sat_no"].to_numpy()
        xyz = g[["x_km", "y_km", "z_km"]].to_numpy()
        d = np.sqrt(((xyz[:, None, :] - xyz[None, :, :]) ** 2).sum(-1))
        i, j = np.nonzero(ids[:, None] < ids[None, :])
        keep = d[i, j] <= max_km if max_km is not None else np.ones(len(i), bool)
        out += [(int(s), int(ids[a]), int(ids[b])) for a, b in zip(i[keep], j[keep])]
    return sorted(out)


@pytest.mark.parametrize("max_km,expected", [(10.0, 2), (50.0, 233)])
def test_close_passes_match_brute_force(cloud, max_km, expected):
    got = sorted((r.seq_no, r.sat_a, r.sat_b) for r in P.close_passes(cloud, ["seq_no"], max_km).collect())
    assert got == brute(cloud.toPandas(), max_km)
    assert len(got) == expected


def test_close_passes_equal_filtered_pair_distances(cloud):
    a = P.close_passes(cloud, ["seq_no"], 120.0).select("seq_no", "sat_a", "sat_b", "distance_km")
    b = P.pair_distances(cloud, ["seq_no"]).where(F.col("distance_km") <= 120.0).select("seq_no", "sat_a", "sat_b", "distance_km")
    assert sorted(a.collect()) == sorted(b.collect())


def test_pair_counts_follow_formulas(cloud):
    n = cloud.where("seq_no = 0").count()
    steps = cloud.select("seq_no").distinct().count()
    assert P.pair_distances(cloud, ["seq_no"]).count() == steps * n * (n - 1) // 2
    assert P.distance_matrix(cloud, ["seq_no"]).count() == steps * n * n


def test_results_do_not_depend_on_fanout(cloud):
    one = P.pair_distances(cloud, ["seq_no"], fanout=1).select("seq_no", "sat_a", "sat_b", "distance_km")
    many = P.pair_distances(cloud.repartition(7), ["seq_no"], fanout=5).select("seq_no", "sat_a", "sat_b", "distance_km")
    assert sorted(one.collect()) == sorted(many.collect())


def test_crowded_cell_split_gives_same_pairs(cloud):
    one = P.close_passes(cloud, ["seq_no"], 300.0).select("seq_no", "sat_a", "sat_b", "distance_km")
    split = P.close_passes(cloud, ["seq_no"], 300.0, bucket_points=2).select("seq_no", "sat_a", "sat_b", "distance_km")
    assert sorted(one.collect()) == sorted(split.collect())


def test_only_crowded_cells_are_replicated(spark):
    """One cell with 40 points among 200 cells with one: the join's right side grows by that cell alone."""
    crowd = spark.range(40).select(F.col("id"), F.lit(5.0).alias("x"))
    far = spark.range(200).select((F.col("id") + 100).alias("id"), (F.col("id") * 100 + 1005.0).alias("x"))
    points = crowd.union(far).select(
        F.lit(0).alias("seq_no"), F.col("id").cast("int").alias("sat_no"), F.lit("n").alias("name"),
        F.timestamp_micros(F.lit(0)).alias("ts"), F.col("x").alias("x_km"), F.lit(5.0).alias("y_km"), F.lit(5.0).alias("z_km"),
    )
    joined = P.radius_pairs(points, points, ["seq_no"], 10.0, bucket_points=10)
    assert joined.count() == 40 * 40 + 200
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan


def test_measured_fanout_splits_large_instants(spark):
    big = spark.range(5000).select(F.lit(0).alias("seq_no"), F.col("id").cast("int").alias("sat_no"))
    assert P.measured_fanout(big, ["seq_no"]) == 10


def test_no_cartesian_product_in_plans(cloud):
    for df in (P.close_passes(cloud, ["seq_no"], 10.0), P.pair_distances(cloud, ["seq_no"])):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_edge_cases(spark):
    rows = [
        (0, 1, "A", 0.0, 0.0, 0.0), (0, 2, "B", 6.0, 8.0, 0.0),  # exactly 10 km apart: kept
        (0, 3, "C", -50.0, -50.0, -50.0), (0, 4, "D", -50.0, -50.0, -50.0),  # coincident, far from the rest
        (0, 5, "E", 100.0, 0.0, 0.0),
    ]
    df = spark.createDataFrame(rows, "seq_no int, sat_no int, name string, x_km double, y_km double, z_km double").withColumn(
        "ts", F.lit("2024-01-01 00:00:00").cast("timestamp")
    )
    got = {(r.sat_a, r.sat_b) for r in P.close_passes(df, ["seq_no"], 10.0).collect()}
    assert got == {(1, 2), (3, 4)}
    zero = {(r.sat_a, r.sat_b) for r in P.close_passes(df, ["seq_no"], 0.0).collect()}
    assert zero == {(3, 4)}


def test_nearest_neighbours_ranks(cloud):
    nn = P.nearest_neighbours(cloud.where("seq_no = 0"), ["seq_no"], k=3)
    pdf = cloud.where("seq_no = 0").toPandas()
    xyz = pdf[["x_km", "y_km", "z_km"]].to_numpy()
    ids = pdf["sat_no"].to_numpy()
    d = np.sqrt(((xyz[:, None] - xyz[None]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    want = set()
    for i, sid in enumerate(ids):
        order = sorted(range(len(ids)), key=lambda j: (d[i, j], ids[j]))[:3]
        want |= {(int(sid), r + 1, int(ids[j])) for r, j in enumerate(order)}
    got = {(r.sat_no, r.nb_rank, r.nb_sat_no) for r in nn.collect()}
    assert got == want
