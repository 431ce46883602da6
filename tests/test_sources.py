"""Catalog framing, track and history parsing on small made-up inputs with odd rows."""

from __future__ import annotations

import datetime as dt
from orbitkit.sources import histories as H
from orbitkit.sources import tracks as TR

ISS0 = "0 ISS (ZARYA)"
ISS1 = "1 25544U 98067A   08264.51782528 -.00002182  00000-0 -11606-4 0  2927"
ISS2 = "2 25544  51.6416 247.4627 0006703 130.5360 325.0288 15.72125391563537"


def _track(sat, name, samples):
    pvt = ",".join(
        f'{{"seqNo":{i},"x":{x},"y":{y},"z":{z},"velocity":7.5,"time":"{t}"}}' for i, (x, y, z, t) in enumerate(samples)
    )
    nm = "null" if name is None else f'"{name}"'
    return f'{{"satelliteNumber":{sat},"name":{nm},"pvt":[{pvt}]}}'


def test_tracks_keep_latest_line_and_skip_bad_ones(spark):
    # Track lines, including blank and truncated ones, are made up for the test.
    t0 = dt.datetime(2024, 1, 1, 1, tzinfo=dt.timezone.utc)
    good = _track(5, "A", [(1.0, 2.0, 3.0, "2024-01-01T00:00:00.000Z"), ("NaN", 0.0, 0.0, "2024-01-01T04:00:00.000+03:00")])
    newer = _track(5, "A", [(9.0, 9.0, 9.0, "2024-01-01T00:00:00.000Z")])
    lines = [
        (1, "tracks/run-00/part-00000", t0, good),
        (1, "tracks/run-00/part-00000", t0, good),  # repeated row
        (2, "tracks/run-00/part-00001", t0 + dt.timedelta(hours=1), newer),  # re-export, written later
        (3, "tracks/run-00/part-00001", t0, ""),  # blank line
        (4, "tracks/run-00/part-00001", t0, good[:40]),  # truncated
        (5, "tracks/run-01/part-00000", t0, good),
        (6, "tracks/run-01/part-00000", t0, _track(6, None, [])),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, file_name string, written_at timestamp, value string")
    latest = {(r.run, r.sat_no): r for r in TR.latest_tracks(df).collect()}
    assert latest[("tracks/run-00", 5)].line_id == 2 and latest[("tracks/run-00", 5)].replaced == 1
    assert latest[("tracks/run-01", 6)].name is None and latest[("tracks/run-01", 6)].pvt == []
    samples = TR.track_samples(df).where("run = 'tracks/run-01'").orderBy("seq_no").collect()
    assert len(samples) == 2 and samples[1].x_km != samples[1].x_km  # NaN kept
    assert samples[1].ts.replace(tzinfo=dt.timezone.utc) == dt.datetime(2024, 1, 1, 1, tzinfo=dt.timezone.utc)
    points = TR.track_points(df).where("run = 'tracks/run-01'").collect()
    assert len(points) == 1


def test_history_layouts(spark):
    # History lines, including a truncated one, are made up for the test.
    lines = [
        (1, "h/part-0", '{"_1":{"_1":5,"_2":11},"_2":[{"_1":"2024-01-01T00:00:00.000Z","_2":12.5},{"_1":"2024-01-01T01:00:00.000Z","_2":NaN}]}'),
        (2, "h/part-1", "((11,5),[(2024-01-01T03:00:00.000+03:00,1.0E-4), (2024-01-01T04:00:00.000+03:00,7.0)])"),
        (3, "h/part-1", "((11,5),[(2024-01-01T03:00:00.000+03:00,1.0E-4), (2024-01-01T04:00"),  # truncated
        (4, "h/part-1", ""),
        (5, "h/part-2", "((7,7),[(2024-01-01T00:00:00.000Z,0.0)])"),  # an object with itself
        (6, "h/part-2", '{"_1":{"_1":11,"_2":5},"_2":[{"_1":"2024-01-01T02:00:00.000Z","_2":NaN}]}'),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, file_name string, value string")
    got = {r.line_id: r for r in H.read_histories(df).collect()}
    assert set(got) == {1, 2, 5, 6}
    assert (got[2].sat_a, got[2].sat_b) == (11, 5)
    assert got[2].samples[0].distance_km == 1.0e-4
    assert got[2].samples[0].ts.replace(tzinfo=dt.timezone.utc) == dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    merged = {(r.sat_a, r.sat_b): r for r in H.merge_histories(H.read_histories(df)).collect()}
    assert set(merged) == {(5, 11)}
    m = merged[(5, 11)]
    # 00:00 and 01:00 appear in two lines each: the smaller distance wins and NaN
    # loses to any number; 02:00 has only NaN, which sorts last.
    hours = [s.ts.hour for s in m.samples]
    dists = [s.distance_km for s in m.samples]
    assert hours == [0, 1, 2]
    assert dists[:2] == [1.0e-4, 7.0] and dists[2] != dists[2]
    assert m.n_samples == 3
