"""Crowding by altitude and latitude, on positions that are made up for the test."""

from __future__ import annotations

import math

import pytest

from orbitkit.operators.catalog import EARTH_RADIUS_KM
from orbitkit.operators.density import crowding


def test_cells(spark):
    low, high = EARTH_RADIUS_KM + 420.0, EARTH_RADIUS_KM + 471.0
    places = [(1, low, 0.0, 0.0), (1, low, 0.0, 0.0), (2, 0.0, low, 1.0), (2, 0.0, high, -1.0), (3, 0.0, 0.0, low), (3, 0.0, 0.0, -low)]
    states = spark.createDataFrame(places, "sat_no int, x_km double, y_km double, z_km double")
    found = {(r.alt_from_km, r.lat_from_deg): r for r in crowding(states, 4).collect()}
    assert {cell: (r.objects, r.mean_objects) for cell, r in found.items()} == {
        (400, 0): (2, 0.75), (450, -10): (1, 0.25), (400, 80): (1, 0.25), (400, -90): (1, 0.25),
    }
    # The belts of a shell add up to its volume.
    belts = sum(math.sin(math.radians(b + 10)) - math.sin(math.radians(b)) for b in range(-90, 90, 10))
    assert belts == pytest.approx(2)
    inner, outer = EARTH_RADIUS_KM + 400, EARTH_RADIUS_KM + 450
    volume = 2 * math.pi / 3 * (outer**3 - inner**3) * math.sin(math.radians(10))
    assert found[400, 0].density_per_km3 == pytest.approx(0.75 / volume)
