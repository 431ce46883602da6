"""Element-set decoding and validation on hand-written records."""

from __future__ import annotations

import datetime as dt

from orbitkit.operators import catalog as C

ISS0 = "0 ISS (ZARYA)"
ISS1 = "1 25544U 98067A   08264.51782528 -.00002182  00000-0 -11606-4 0  2927"
ISS2 = "2 25544  51.6416 247.4627 0006703 130.5360 325.0288 15.72125391563537"


def _decode(spark, rows):
    df = spark.createDataFrame(rows, "set_id bigint, line0 string, line1 string, line2 string")
    return {r["set_id"]: r for r in C.decode_elements(df).collect()}


def test_iss_fields_exact(spark):
    r = _decode(spark, [(1, ISS0, ISS1, ISS2)])[1]
    assert r["valid"] and r["reason"] is None and r["checksum_ok"]
    assert r["name"] == "ISS (ZARYA)"
    assert r["sat_no"] == 25544 and r["classification"] == "U"
    assert (r["launch_year"], r["launch_no"], r["launch_piece"]) == (98, 67, "A")
    assert r["epoch_day"] == 264.51782528
    assert abs(r["ndot"] - (-0.00002182)) < 1e-15
    assert r["nddot"] == 0.0
    assert abs(r["bstar"] - (-1.1606e-5)) < 1e-18
    assert r["element_no"] == 292
    assert r["inclination_deg"] == 51.6416 and r["raan_deg"] == 247.4627
    assert abs(r["eccentricity"] - 0.0006703) < 1e-15
    assert r["arg_perigee_deg"] == 130.536 and r["mean_anomaly_deg"] == 325.0288
    assert r["mean_motion_rev_day"] == 15.72125391 and r["rev_no"] == 56353
    want = dt.datetime(2008, 9, 20, 12, 25, 40, 104192, tzinfo=dt.timezone.utc)
    got = r["epoch_ts"].replace(tzinfo=dt.timezone.utc)
    assert got == want


def test_reasons_in_order(spark):
    # Deliberately corrupted copies of the published record, made up for the test.
    bad_sum = ISS1[:68] + "0"
    other = "2 25545  51.6416 247.4627 0006703 130.5360 325.0288 15.72125391563538"
    blank_desig = ISS1[:9] + "        " + ISS1[17:]
    # Recompute the checksum of the blanked designator line so only the blank differs.
    body = blank_desig[:68]
    digit = sum(1 if c == "-" else int(c) for c in body if c.isdigit() or c == "-") % 10
    blank_desig = body + str(digit)
    rows = [
        (1, ISS0, None, ISS2),
        (2, ISS0, ISS1[:60], ISS2),
        (3, ISS0, "3" + ISS1[1:], ISS2),
        (4, ISS0, ISS1, other),
        (5, ISS0, bad_sum, ISS2),
        (6, None, blank_desig, ISS2),
        (7, " 0  padded name \r", ISS1 + " \r", ISS2 + "  "),
    ]
    got = _decode(spark, rows)
    assert got[1]["reason"] == "missing_line"
    assert got[2]["reason"] == "length"
    assert got[3]["reason"] == "prefix"
    assert got[4]["reason"] == "number"
    assert got[5]["reason"] == "checksum"
    assert got[6]["valid"] and got[6]["launch_year"] is None and got[6]["name"] is None
    assert got[7]["valid"] and got[7]["name"] == "0  padded name"


def test_epoch_years_wrap_at_57(spark):
    def line(yy):
        body = ISS1[:18] + yy + ISS1[20:68]
        digit = sum(1 if c == "-" else int(c) for c in body if c.isdigit() or c == "-") % 10
        return body + str(digit)

    got = _decode(spark, [(1, ISS0, line("56"), ISS2), (2, ISS0, line("57"), ISS2)])
    assert got[1]["epoch_ts"].year == 2056
    assert got[2]["epoch_ts"].year == 1957


def test_current_catalog_keeps_newest_epoch(spark):
    later = ISS1[:20] + "264.61782528" + ISS1[32:68]
    digit = sum(1 if c == "-" else int(c) for c in later if c.isdigit() or c == "-") % 10
    later = later + str(digit)
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, "primary", ts, ISS0, later, ISS2),
        (2, "mirror", ts + dt.timedelta(days=9), ISS0, ISS1, ISS2),  # fetched later, older epoch
        (2, "mirror", ts + dt.timedelta(days=9), ISS0, ISS1, ISS2),  # exact re-delivery
    ]
    df = spark.createDataFrame(rows, "set_id bigint, source string, fetched_at timestamp, line0 string, line1 string, line2 string")
    cur = C.current_catalog(df).collect()
    assert len(cur) == 1 and cur[0]["set_id"] == 1
