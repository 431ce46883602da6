"""Frame conversions and file round trips."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import numpy as np
from pyspark.sql import functions as F

from orbitkit.operators import frames as FR
from orbitkit.operators import sgp4_kernel as K
from orbitkit.sources import tracks as TR


def test_gmst_matches_kernel(spark):
    ts = dt.datetime(2024, 1, 1, 6, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp").select(FR.gmst_rad(F.col("ts")).alias("g"))
    jd = ts.timestamp() / 86400 + 2440587.5
    assert abs(df.first().g - float(K.gstime(np.array([jd]))[0])) < 1e-9


def test_rotation_keeps_norm_and_geodetic_converts_back(spark):
    rows = [(7000.0, -1200.0, 300.0), (-42000.0, 5000.0, 10.0), (100.0, 200.0, 6400.0), (6378.137, 0.0, 0.0)]
    ts = dt.datetime(2024, 1, 1, 6, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(i, ts, x, y, z, 0.0, 7.0, 0.0) for i, (x, y, z) in enumerate(rows)],
                               "sat_no int, ts timestamp, x_km double, y_km double, z_km double, vx_km_s double, vy_km_s double, vz_km_s double")
    fixed = FR.teme_to_earth_fixed(df)
    g = FR.geodetic(fixed).orderBy("sat_no").collect()
    a, e2 = FR.WGS84_A, FR.WGS84_E2
    for (x0, y0, z0), r in zip(rows, g):
        assert abs(math.sqrt(r.x_km**2 + r.y_km**2 + r.z_km**2) - math.sqrt(x0**2 + y0**2 + z0**2)) < 1e-6
        assert 0.0 <= r.lon_rad < 2 * math.pi and abs(r.speed_km_s - 7.0) < 1e-12
        n = a / math.sqrt(1 - e2 * math.sin(r.lat_rad) ** 2)
        xb = (n + r.alt_km) * math.cos(r.lat_rad) * math.cos(r.lon_rad)
        yb = (n + r.alt_km) * math.cos(r.lat_rad) * math.sin(r.lon_rad)
        zb = (n * (1 - e2) + r.alt_km) * math.sin(r.lat_rad)
        assert math.dist((xb, yb, zb), (r.x_km, r.y_km, r.z_km)) < 1e-6  # 1 mm


def test_history_folder_reader_reads_every_part_file(spark, scratch):
    from orbitkit.sources import histories as H

    # Made-up history lines in both layouts, one of them truncated.
    lines = [
        "((5,11),[(2024-01-01T00:00:00.000Z,1.5)])",
        '{"_1":{"_1":3,"_2":4},"_2":[{"_1":"2024-01-01T00:00:00.000Z","_2":2.5}]}',
        "((5,11),[(2024-01-01T00:00",
    ]
    path = os.path.join(scratch, "histories")
    spark.createDataFrame([(v,) for v in lines], "value string").repartition(3).write.text(path)
    raw = H.read_history_folder(spark, path)
    assert raw.count() == 3 and raw.select("line_id").distinct().count() == 3
    parsed = H.read_histories(raw)
    assert sorted((r.sat_a, r.sat_b) for r in parsed.collect()) == [(3, 4), (5, 11)]


def test_nest_and_flatten_round_trip(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "A", 1, t0 + dt.timedelta(hours=1), 1.0, 2.0, 3.0, 7.0), (1, "A", 0, t0, 4.0, 5.0, 6.0, 7.1), (2, None, 0, t0, 0.0, 0.0, 0.0, 3.0)]
    flat = spark.createDataFrame(rows, "sat_no int, name string, seq_no int, ts timestamp, x_km double, y_km double, z_km double, speed_km_s double")
    nested = TR.nest_tracks(flat, ["sat_no", "name"])
    assert [s.seq_no for s in nested.where("sat_no = 1").first().pvt] == [0, 1]
    back = TR.flatten_tracks(nested).select(*flat.columns)
    assert sorted(back.collect()) == sorted(flat.collect())


def test_shift_instant_is_exact(spark):
    from orbitkit.functions.timefmt import shift_instant

    t0 = dt.datetime(2024, 1, 22, 4, tzinfo=dt.timezone.utc)
    got = spark.createDataFrame([(t0,)], "ts timestamp").select(shift_instant(F.col("ts"), days=-21, hours=-4).alias("t")).first().t
    assert got.replace(tzinfo=dt.timezone.utc) == dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_geodetic_against_known_positions(spark):
    """Positions built from latitude and altitude come back within a millimetre, also on the polar axis."""
    a, e2 = FR.WGS84_A, FR.WGS84_E2
    wanted = [(lat, alt) for lat in (-90.0, -89.99999, -45.0, 0.0, 1e-6, 30.0, 71.0, 90.0) for alt in (-5.0, 0.0, 400.0, 20_000.0, 36_000.0, 400_000.0)]
    rows = []
    for lat, alt in wanted:
        s, c = (0.0 if abs(lat) == 90 and f is math.cos else f(math.radians(lat)) for f in (math.sin, math.cos))
        n = a / math.sqrt(1 - e2 * s * s)
        rows.append((-(n + alt) * c, 0.0, (n * (1 - e2) + alt) * s))
    found = FR.geodetic(spark.createDataFrame(rows, "x_km double, y_km double, z_km double").coalesce(1)).collect()
    for (lat, alt), r in zip(wanted, found, strict=True):
        assert abs(r.alt_km - alt) < 1e-6 and abs(r.lat_rad - math.radians(lat)) * (a + alt) < 1e-6


def test_filter_on_altitude_stays_small(spark):
    points = spark.createDataFrame([(7000.0, 0.0, 0.0)], "x_km double, y_km double, z_km double")
    plan = FR.geodetic(points).where("alt_km < 900 and lat_rad > -1")._jdf.queryExecution().optimizedPlan().toString()
    assert len(plan) < 20_000
