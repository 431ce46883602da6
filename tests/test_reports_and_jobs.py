"""Reports, screenings and whole jobs over small tables with answers that can be read off.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from orbitkit.plans import catalog_queries, jobs, track_queries

RUN = "tracks/run-04"


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    """One run of three objects on the x axis: 1 at 7000 km, 2 at 7003 then 7200 km, 3 at 7009 km."""
    folder = str(tmp_path_factory.mktemp("exports"))
    places = {1: (7000, 7000), 2: (7003, 7200), 3: (7009, 7009)}
    rows = []
    for n, xs in places.items():
        pvt = [{"seqNo": i, "x": x, "y": 0.0, "z": 0.0, "velocity": 7.5, "time": f"2024-01-01T0{i}:00:00.000Z"} for i, x in enumerate(xs)]
        rows.append((n, f"{RUN}/part-0", json.dumps({"satelliteNumber": n, "name": f"OBJ {n}", "pvt": pvt})))
    table = spark.createDataFrame(rows, "line_id long, file_name string, value string").withColumn("written_at", F.timestamp_seconds(F.lit(0)))
    table.write.parquet(f"{folder}/tracks.parquet")
    return folder


def found(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_track_reports(spark, exports):
    close = found(jobs.close_pass_report(spark, exports), "seq_no", "line")
    assert close == [
        (0, "2024-01-01T00:00:00.000Z OBJ 1 & OBJ 2 -> 3.000 km"),
        (0, "2024-01-01T00:00:00.000Z OBJ 1 & OBJ 3 -> 9.000 km"),
        (0, "2024-01-01T00:00:00.000Z OBJ 2 & OBJ 3 -> 6.000 km"),
        (1, "2024-01-01T01:00:00.000Z OBJ 1 & OBJ 3 -> 9.000 km"),
    ]
    matrix = found(jobs.matrix_report(spark, exports), "seq_no", "sat_a", "sat_b", "line")
    assert [r[:3] for r in matrix] == [(i, a, b) for i in (0, 1) for a in (1, 2, 3) for b in (1, 2, 3)]
    assert matrix[10][3] == "2024-01-01T01:00:00.000Z OBJ 1-1-> OBJ 2-2 time1: 1 time2: 1 km 200.000"
    report = jobs.geodetic_report(spark, exports).orderBy("sat_no").first()
    assert (report.lon_rad, report.lat_rad) == (0, 0) and report.alt_km == pytest.approx(7000 - 6378.137)
    assert report.report.split("\n")[:3] == ["2024-01-01T00:00:00.000Z", "Name : OBJ 1", "Lon : 0.0"]


def test_track_distances(spark, exports):
    assert found(track_queries.distances_from_target(spark, exports, 2), "seq_no", "sat_no", "distance_km") == [(0, 1, 3), (0, 3, 6), (1, 1, 200), (1, 3, 191)]
    nearest = track_queries.closest_approach_per_pair(spark, exports)
    assert found(nearest, "sat_a", "sat_b", "min_km", "min_seq_no", "samples_within") == [(1, 2, 3, 0, 1), (1, 3, 9, 0, 2), (2, 3, 6, 0, 1)]
    assert found(track_queries.close_pass_partners(spark, exports), "sat_no", "partners", "close_samples", "min_km") == [(1, 2, 3, 3), (2, 2, 2, 3), (3, 2, 3, 6)]
    quantiles = track_queries.pair_distance_quantiles(spark, exports)
    assert found(quantiles, "seq_no", "pairs", "p01", "p50", "p99") == [(0, 3, 3, 6, 9), (1, 3, 9, 191, 200)]


def test_track_samples(spark, exports):
    assert found(track_queries.object_at_step(spark, exports, 2, 1), "run", "sat_no", "seq_no", "x_km") == [(RUN, 2, 1, 7200)]
    assert found(track_queries.others_at_step(spark, exports, 2, 1), "sat_no", "x_km") == [(1, 7000), (3, 7009)]
    assert found(track_queries.preview_positions(spark, exports, RUN, 4), "sat_no", "seq_no") == [(1, 0), (1, 1), (2, 0), (2, 1)]
    assert {tuple(r) for r in track_queries.approx_distinct_objects(spark, exports).collect()} == {(None, 3), (RUN, 3)}


def record(number: int, name: str, anomaly: float, motion: float = 15.5) -> list[str]:
    """A name line and two element lines with right checksums."""
    lines = [
        f"1 {number:05d}U 98067A   23364.50000000  .00000000  00000-0  00000-0 0  292",
        f"2 {number:05d}  51.6416 247.4627 0006703 130.5360 {anomaly:8.4f} {motion:11.8f}56353",
    ]
    return [f"0 {name}", *[line + str(sum(int(c) if c.isdigit() else c == "-" for c in line) % 10) for line in lines]]


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    """Two objects a few kilometres apart, one on the other side of the orbit, and one too low to fly."""
    folder = str(tmp_path_factory.mktemp("deliveries"))
    records = [record(99999, "ONE", 10.0), record(20, "TWO", 10.05), record(30, "FAR", 190.0), record(40, "LOW", 0.0, 17.5)]
    when = dt.datetime(2023, 12, 31, tzinfo=dt.timezone.utc)
    sets = [(i, "primary", when, *r) for i, r in enumerate(records)]
    spark.createDataFrame(sets, "set_id long, source string, fetched_at timestamp, line0 string, line1 string, line2 string").write.parquet(f"{folder}/element_sets.parquet")
    text = "\n".join(line for r in records[:3] for line in r)
    spark.createDataFrame([(1, "catalogs/a.txt", when, text)], "file_id long, file_name string, fetched_at timestamp, content string").write.parquet(f"{folder}/catalog_files.parquet")
    return folder


def test_screenings(spark, deliveries):
    near = catalog_queries.target_screening(spark, deliveries).collect()
    assert [(r.sat_no, r.hits) for r in near] == [(20, 24)] and 5 < near[0].min_km < 7
    decayed = catalog_queries.decayed_objects(spark, deliveries).collect()
    assert [(r.sat_no, r.failed_steps) for r in decayed] == [(40, 24)]
    assert decayed[0].first_failed_ts.replace(tzinfo=dt.timezone.utc) == dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_jobs(spark, deliveries):
    [close] = jobs.close_pass_job(spark, deliveries).collect()
    assert (close.sat_a, close.sat_b, close.name_a) == (20, 99999, "TWO") and 5 < close.distance_km < 7
    assert close.line == f"2024-01-01T00:00:00.000Z TWO & ONE -> {close.distance_km} km"

    matrix = {(r.seq_no, r.sat_a, r.sat_b): r for r in jobs.distance_matrix_job(spark, deliveries).collect()}
    assert len(matrix) == 4 * 9 and all(r.distance_km == matrix[i, b, a].distance_km for (i, a, b), r in matrix.items())
    assert all(matrix[i, a, a].distance_km == 0 for i in range(4) for a in (20, 30, 99999))
    assert matrix[1, 20, 30].line.startswith("2024-01-01T12:15:15.127Z TWO-20-> FAR-30 time1: 1 time2: 1 km 13")

    tracks = {r.sat_no: r for r in jobs.track_export_job(spark, deliveries).collect()}
    assert {n: [s.seq_no for s in t.pvt] for n, t in tracks.items()} == {n: [0, 1, 2, 3] for n in (20, 30, 99999)}
    assert {(t.pvt[1].ts - t.pvt[0].ts).total_seconds() for t in tracks.values()} == {900}
    assert all(math.hypot(s.x_km, s.y_km, s.z_km) == pytest.approx(6795, abs=25) for t in tracks.values() for s in t.pvt)

    states = jobs.state_report_job(spark, deliveries).collect()
    assert len(states) == 3
    for s in states:
        assert abs(s.lat_rad) < math.radians(52) and 380 < s.alt_km < 460 and s.speed_km_s == pytest.approx(7.66, abs=0.03)
        assert s.report.split("\n")[1:] == [f"Name : {s.name}", *[f"{k} : {v}" for k, v in (("Lon", s.lon_rad), ("Lat", s.lat_rad), ("Alt", s.alt_km), ("Velocity", s.speed_km_s))]]


def test_lines_of_all_pairs_are_stored_once(spark, deliveries, monkeypatch):
    """Rows for all pairs are very many: their lines are written compressed, and only the ephemeris is stored besides."""
    stored, out = [], f"{deliveries}/matrix"
    store = jobs.store_table
    monkeypatch.setattr(jobs, "store_table", lambda df, purpose: stored.append(purpose) or store(df, purpose))
    catalog = jobs.file_catalog(spark.read.parquet(f"{deliveries}/catalog_files.parquet"))
    report = jobs.distance_matrix_run(spark, catalog, dt.datetime(2024, 1, 1), 900, 1, out)
    lines = spark.read.text(out)
    assert sorted(r.value for r in lines.collect()) == sorted(r.line for r in report.collect()) and lines.count() == 36
    assert stored == ["ephemeris"] and all(name.endswith(".txt.gz") for name in lines.inputFiles())
