"""Objects that fly together.  All points are made up for the tests."""

from __future__ import annotations

import random

from orbitkit.operators.groups import companions, connected_components, lasting_pairs

POINT = "run string, sat_no int, seq_no int, name string, x_km double, y_km double, z_km double"


def points(spark, rows):
    return spark.createDataFrame([(run, n, step, None, float(x), 0.0, 0.0) for run, n, step, x in rows], POINT).selectExpr("*", "timestamp_seconds(seq_no) AS ts")


def test_groups(spark):
    rows = [("a", n, step, x + 7000 * step) for n, x in ((9, 0), (4, 8), (7, 16), (2, 500)) for step in range(3)]  # a chain and a loner
    rows += [("b", n, step, x) for n, x in ((9, 0), (4, 8)) for step in range(3)] + [("b", 4, 3, 0), ("b", 9, 3, 11)]  # part once
    rows += [("c", 1, 0, 0), ("c", 2, 0, 0), ("c", 2, 1, 0), ("c", 1, 2, 0)]  # share one step only
    rows += [("d", 1, 0, 0), ("d", 2, 0, 10), ("d", 1, 1, 0), ("d", 2, 1, 0), ("d", 2, 5, 99)]  # exactly at the limit; a step of its own
    found = companions(points(spark, rows), "run", "seq_no", 10.0).collect()
    assert sorted(tuple(r) for r in found) == [("a", 4, 4, 3), ("a", 7, 4, 3), ("a", 9, 4, 3), ("d", 1, 1, 2), ("d", 2, 1, 2)]
    assert companions(points(spark, rows[:1]), "run", "seq_no", 10.0).collect() == []


def test_repeated_points(spark):
    """An object with two points at a step is only close if both are."""
    near = [("a", n, step, 0) for n in (1, 2) for step in range(2)]
    assert lasting_pairs(points(spark, near + [("a", 2, 1, 5)]), ["run"], "seq_no", 10.0).count() == 1
    assert lasting_pairs(points(spark, near + [("a", 2, 1, 50)]), ["run"], "seq_no", 10.0).count() == 0


def test_components(spark):
    rng = random.Random(3)
    chain = list(range(100, 160))
    rng.shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((5, n) for n in range(6, 60)), (1, 2), (2, 1), (3, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    wanted = {n: 100 for n in chain} | {n: 5 for n in range(5, 60)} | {1: 1, 2: 1, 3: 3}
    assert found == wanted
