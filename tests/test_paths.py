"""Segments, encounters and station passes against the orbit model, read every second.  All objects are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
import tracemalloc

import numpy as np
import pytest

from orbitkit.operators import frames, propagation
from orbitkit.operators.passes import station_frame
from orbitkit.session import store_table

START = propagation.utc("2024-01-01T00:00:00Z")
HOURS = 2
SECONDS = HOURS * 3600
STATION = (39.9, 32.9)


@pytest.fixture(scope="module")
def catalog(spark):
    """Objects in one thin shell, some in formation, one through the ground, two far out."""
    rng = random.Random(5)
    epoch = START - dt.timedelta(hours=9)
    rows = [(n, epoch, 1e-5, 0.001, rng.uniform(0, 360), rng.uniform(40, 140), rng.uniform(0, 360), 15.0, rng.uniform(0, 360)) for n in range(1, 50)]
    first = rows[0]
    rows.append((50, *first[1:6], first[6] + 0.02, *first[7:]))  # follows object 1
    rows.append((51, *first[1:]))  # the same orbit
    rows.append((52, epoch, 1e-5, 0.2, *rows[3][4:]))
    rows.append((53, epoch, 0.0, 0.0003, 10.0, 0.05, 40.0, 1.0027, 350.0))
    rows.append((54, epoch, 0.0, 0.7, 270.0, 63.4, 20.0, 2.0057, 30.0))
    names = ", ".join(f"{c} {'timestamp' if c == 'epoch_ts' else 'double'}" for c in propagation.ELEMENT_INPUTS)
    return spark.createDataFrame(rows, "sat_no int, " + names).cache()


@pytest.fixture(scope="module")
def model(catalog):
    """Earth-fixed positions of all objects at every second of the span, NaN where the model fails."""
    states = frames.teme_to_earth_fixed(propagation.ephemeris_teme(catalog, START, 1, HOURS + 0.001))
    read = states.where("ok").select("sat_no", "seq_no", "x_km", "y_km", "z_km").toPandas()
    found = np.full((55, SECONDS + 1, 3), np.nan)
    read = read[read.seq_no <= SECONDS]
    found[read.sat_no, read.seq_no] = read[["x_km", "y_km", "z_km"]]
    return found


def seconds(instant: dt.datetime) -> float:
    return (instant.replace(tzinfo=dt.timezone.utc) - START).total_seconds()


def scanned(model: np.ndarray, max_km: float) -> list[tuple[int, int, float, float]]:
    """(a, b, second, distance) of each encounter, paths being straight within a second."""
    found = []
    for a in range(1, 55):
        for b in range(a + 1, 55):
            d = model[b] - model[a]
            change = np.diff(d, axis=0)
            size = (change**2).sum(axis=1)
            part = np.clip(-(d[:-1] * change).sum(axis=1) / np.where(size > 0, size, 1), 0, 1)
            gap = np.linalg.norm(d[:-1] + part[:, None] * change, axis=1)
            edges = np.flatnonzero(np.diff(np.r_[0, gap <= max_km, 0]))
            for first, last in edges.reshape(-1, 2):
                k = first + int(np.argmin(gap[first:last]))
                found.append((a, b, k + part[k], gap[k]))
    return found


def test_station_frame():
    place, up = station_frame(90.0, 0.0, 1.0)
    assert math.isclose(place[2], frames.WGS84_B + 1) and math.isclose(up[2], 1)
    assert station_frame(0.0, 90.0, 0.0)[0][1] == pytest.approx(frames.WGS84_A)
