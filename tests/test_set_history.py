"""Sets in force, neighbours by epoch and failure gaps against plain-Python answers on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from orbitkit.operators import propagation, sgp4_kernel
from orbitkit.operators import set_history as SH

START = dt.datetime(2023, 10, 1, tzinfo=dt.timezone.utc)


def test_sets_in_force(spark):
    rng = random.Random(3)
    epochs = {(rng.choice([1, 1, 1, 2, 3]), rng.choice([-5000, 0, 3600, 3601, rng.randrange(-90_000, 400_000)])) for _ in range(60)}
    rows = [(sat, START + dt.timedelta(seconds=s), i) for i, (sat, s) in enumerate(sorted(epochs))]
    sets = spark.createDataFrame(rows, "sat_no int, epoch_ts timestamp, set_id long")
    found = {(r.sat_no, r.step): r.set_id for r in SH.sets_in_force(sets, START, 3600, 72).selectExpr("*", f"(unix_seconds(ts) - {int(START.timestamp())}) / 3600 AS step").collect()}
    want = {}
    for sat in (1, 2, 3):
        for step in range(72):
            old = [(e, i) for s, e, i in rows if s == sat and e <= START + dt.timedelta(hours=step)]
            if old:
                want[sat, step] = max(old)[1]
    assert found == want


def test_gaps_lie_between_successes(spark):
    # One letter per hour: s succeeds, f fails.
    objects = {1: "sffsfs", 2: "ffss", 3: "ssff", 4: "ffff", 5: "sfsffff", 6: "s"}
    rows = [(sat, START + dt.timedelta(hours=i), c == "f") for sat, states in objects.items() for i, c in enumerate(states)]
    gaps = SH.failure_gaps(spark.createDataFrame(rows, "sat_no int, ts timestamp, failed boolean"))
    hours = gaps.selectExpr("sat_no", f"(unix_seconds(first_ts) - {int(START.timestamp())}) div 3600", f"(unix_seconds(last_ts) - {int(START.timestamp())}) div 3600", "failed_steps")
    assert sorted(map(tuple, hours.collect())) == [(1, 1, 2, 2), (1, 4, 4, 1), (5, 1, 1, 1)]


def test_errors_of_age(spark):
    """Three sets of one object and the last of another, with errors by the orbit model itself; a failing set is left out."""
    days = [dt.datetime(2023, 12, d, h, tzinfo=dt.timezone.utc) for d, h in ((1, 0), (2, 12), (5, 11))]
    shape = (1e-4, 0.001, 10.0, 51.6)
    rows = [(7, day, *shape, anomaly, 15.5, 30.0) for day, anomaly in zip(days, (0.0, 120.0, 35.0))]
    rows += [(8, days[0], *shape, 0.0, 15.5, 30.0), (9, days[0], *shape, 0.0, 18.0, 30.0), (9, days[1], *rows[0][2:])]
    names = ", ".join(f"{c} {'timestamp' if c == 'epoch_ts' else 'double'}" for c in propagation.ELEMENT_INPUTS)
    sets = spark.createDataFrame(rows, "sat_no int, " + names)

    def position(row, at):
        epoch = np.array([row[1].timestamp() / 86400 + 2440587.5])
        state = sgp4_kernel.sgp4_init(epoch, *[np.array([v]) for v in row[2:]])
        return sgp4_kernel.sgp4_propagate(state, np.array([(at - row[1]).total_seconds() / 60]))[0][0]

    wanted = [np.linalg.norm(position(old, new[1]) - position(new, new[1])) for old, new in zip(rows, rows[1:3])]
    errors = SH.errors_of_age(sets)
    assert [r.error_km for r in errors.orderBy("epoch_ts").collect()] == pytest.approx(wanted, rel=1e-6)
    ages = {r.age_days: r for r in SH.error_by_age(errors.union(errors)).collect()}
    assert {a: (r.comparisons, r.max_km) for a, r in ages.items()} == {1: (2, pytest.approx(wanted[0])), 2: (2, pytest.approx(wanted[1]))}
