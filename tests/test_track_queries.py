"""Track queries on the stored tracks table against a plain-Python brute force.

The brute force parses each line with the standard ``json`` module (which
accepts bare NaN), keeps the last-written usable line per run and object,
and compares every pair of points directly.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import os

import pytest

from orbitkit.plans import track_queries as Q
from orbitkit.sources.tables import read_table


def _usable(value):
    try:
        rec = json.loads(value)
    except (ValueError, TypeError):
        return None
    if not isinstance(rec, dict) or not isinstance(rec.get("satelliteNumber"), int) or isinstance(rec.get("satelliteNumber"), bool):
        return None
    if not isinstance(rec.get("pvt"), list):
        return None
    return rec


@pytest.fixture(scope="module")
def brute_force(spark, data_root):
    rows = read_table(spark, os.path.join(data_root, "sf0.01"), "tracks").collect()
    lines = {r.line_id: r for r in rows}
    kept = {}
    counts = {}
    for r in lines.values():
        run = "/".join(r.file_name.split("/")[:2])
        c = counts.setdefault(run, {"lines": 0, "usable": 0, "objects": set()})
        c["lines"] += 1
        rec = _usable(r.value)
        if rec is None:
            continue
        c["usable"] += 1
        c["objects"].add(rec["satelliteNumber"])
        key = (run, rec["satelliteNumber"])
        order = (r.written_at, r.line_id)
        if key not in kept or order > kept[key][0]:
            kept[key] = (order, rec)
    points = {}
    for (run, sat), (_, rec) in kept.items():
        for e in rec["pvt"]:
            xyz = (e["x"], e["y"], e["z"])
            if all(isinstance(v, (int, float)) and math.isfinite(v) for v in xyz):
                points.setdefault((run, e["seqNo"]), []).append((sat, xyz))
    return counts, kept, points


def test_count_objects(spark, data_root, brute_force):
    counts, kept, _ = brute_force
    got = {r.run: r for r in Q.count_objects(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert set(got) == set(counts)
    for run, c in counts.items():
        samples = sum(len(rec["pvt"]) for (r, _), (_, rec) in kept.items() if r == run)
        assert (got[run].lines, got[run].usable, got[run].objects, got[run].samples) == (c["lines"], c["usable"], len(c["objects"]), samples)


@pytest.mark.parametrize("max_km", [10.0, 100.0])
def test_close_passes(spark, data_root, brute_force, max_km):
    _, _, points = brute_force
    want = set()
    for (run, seq), pts in points.items():
        for (a, pa), (b, pb) in itertools.combinations(sorted(pts), 2):
            if math.dist(pa, pb) <= max_km:
                want.add((run, seq, a, b))
    got = {(r.run, r.seq_no, r.sat_a, r.sat_b) for r in Q.close_passes(spark, os.path.join(data_root, "sf0.01"), max_km).collect()}
    assert got == want and len(want) > 0


def test_pair_distance_count(spark, data_root, brute_force):
    _, _, points = brute_force
    n = sum(len(p) * (len(p) - 1) // 2 for p in points.values())
    assert Q.pair_distances(spark, os.path.join(data_root, "sf0.01")).count() == n


def test_ranked_close_passes_are_dense(spark, data_root):
    ranks = [r["rank"] for r in Q.ranked_close_passes(spark, os.path.join(data_root, "sf0.01")).collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))
    ordered = Q.ranked_close_passes(spark, os.path.join(data_root, "sf0.01")).orderBy("rank").collect()
    keys = [(r.distance_km, r.sat_a, r.sat_b, r.run, r.seq_no) for r in ordered]
    assert keys == sorted(keys)


def test_latest_tracks_times(spark, data_root, brute_force):
    _, kept, _ = brute_force
    got = {(r.run, r.sat_no): r.line_id for r in Q.latest_tracks(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert got == {k: v[0][1] for k, v in kept.items()}
    assert all(isinstance(v[0][0], dt.datetime) for v in kept.values())
