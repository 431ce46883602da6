"""Catalog text read by path: framing across file splits, ingest, and the near-pair history job."""

from __future__ import annotations

import itertools
import math
import os

import pytest

from orbitkit.operators import propagation as PR
from orbitkit.plans.folder_jobs import near_pair_history
from orbitkit.plans.jobs import file_catalog
from orbitkit.sources.tables import read_table


@pytest.fixture()
def folder(spark, sf001, scratch):
    """The stored catalog files as text files named by their number."""
    path = os.path.join(scratch, "catalog")
    os.makedirs(path)
    for r in read_table(spark, sf001, "catalog_files").collect():
        with open(os.path.join(path, f"{r.file_id}.txt"), "w", encoding="utf-8", newline="") as f:
            f.write(r.content)
    return path


@pytest.fixture()
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_near_pair_histories_against_all_pairs(spark, sf001, folder, scratch):
    start = PR.utc("2024-01-01T00:00:00Z")
    found = near_pair_history(spark, folder, os.path.join(scratch, "histories"), start, 3600, 6, 900.0).collect()
    points: dict = {}
    catalog = file_catalog(read_table(spark, sf001, "catalog_files"))
    for r in PR.ephemeris_teme(catalog, start, 3600, 6).where("ok").collect():
        points.setdefault(r.sat_no, {})[r.ts] = (r.x_km, r.y_km, r.z_km)
    want = {}
    for a, b in itertools.combinations(sorted(points), 2):
        samples = sorted((math.dist(points[a][t], points[b][t]), t) for t in points[a].keys() & points[b].keys())
        if samples and samples[0][0] <= 900:
            want[a, b] = samples
    assert {(r.sat_a, r.sat_b) for r in found} == set(want) and want
    for r in found:
        assert [s.distance_km for s in r.samples] == pytest.approx([d for d, _ in want[r.sat_a, r.sat_b]], abs=1e-6)
