"""Comparison helpers for tests: normalise Spark and DuckDB results to sortable rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["element_sets", "operator_sets", "catalog_files", "tracks", "pair_history_lines", "feed_ticks", "run_requests", "part", "nation"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def norm(v, digits: int = 9):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def rows(seq, digits: int = 9) -> list:
    return sorted((tuple(norm(x, digits) for x in r) for r in seq), key=repr)


def spark_rows(df, digits: int = 9) -> list:
    return rows(df.collect(), digits)


def sql_rows(con, sql: str, digits: int = 9) -> list:
    return rows(con.execute(sql).fetchall(), digits)
