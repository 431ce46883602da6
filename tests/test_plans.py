"""Physical-plan properties the queries rely on at scale."""

from __future__ import annotations

import os

from orbitkit.operators import catalog as C
from orbitkit.plans import catalog_queries as CQ
from orbitkit.plans import track_queries as TQ
from orbitkit.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_filter_reaches_the_scan(spark, sf001):
    plan = _plan(TQ.preview_positions(spark, sf001))
    assert "StringStartsWith(file_name,tracks/run-00/)" in plan


def test_decode_stays_in_generated_code(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(C.current_catalog(read_table(spark, sf001, "element_sets")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    decode_lines = [
        line for line in plan.splitlines()
        if "regexp_replace(line1" in line and "FileScan" not in line and ("Project" in line or "Filter" in line)
    ]
    assert decode_lines and all("*(" in line for line in decode_lines)


def test_ephemeris_has_no_cartesian_product(spark, sf001):
    plan = _plan(CQ.ephemeris_of(spark, CQ.catalog(spark, sf001), "2024-01-01T00:00:00Z", 3600, 24))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_only_needed_columns_are_read(spark, sf001):
    plan = _plan(CQ.orbit_regimes(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "element_sets" in line]
    assert scan and "source" not in scan[0].split("ReadSchema:")[1]
    assert os.path.isdir(sf001)
