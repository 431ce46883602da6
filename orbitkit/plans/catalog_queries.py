"""Queries over delivered element sets: validation, the current catalog, and
states, ephemerides and screenings propagated from it.

Each public function takes (spark, data_dir) and reads ``element_sets``.
Instants and thresholds are keyword parameters with the job defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitkit.functions import elements as E
from orbitkit.operators import catalog as C
from orbitkit.operators import frames as FR
from orbitkit.operators import propagation as PR
from orbitkit.operators import proximity as P
from orbitkit.session import store_table
from orbitkit.sources.tables import read_table

DAY_START = "2024-01-01T00:00:00Z"


def element_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "element_sets")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current catalog: per catalog number the newest valid set."""
    return C.current_catalog(element_sets(spark, data_dir))


def parse_element_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of every distinct delivered set with checksum and parse flags."""
    return C.parse_element_sets(element_sets(spark, data_dir))


def invalid_set_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct invalid sets by source and first failed check."""
    return C.invalid_set_counts(element_sets(spark, data_dir))


def duplicate_element_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines delivered again under new set ids, with counts and time span."""
    return C.duplicate_element_sets(element_sets(spark, data_dir))


def name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names held by two or more catalog numbers in the current catalog."""
    return C.name_conflicts(catalog(spark, data_dir))


def orbit_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period, size and propagation model of every current object."""
    return C.orbit_regimes(catalog(spark, data_dir))


def propagate_states(spark: SparkSession, data_dir: str, at: str = DAY_START) -> DataFrame:
    """TEME position and velocity of every current object at one instant, with a success flag."""
    s = PR.states_at(catalog(spark, data_dir), PR.utc(at))
    return s.select("sat_no", "ts", "x_km", "y_km", "z_km", "vx_km_s", "vy_km_s", "vz_km_s", "ok")


def _earth_fixed_at(spark: SparkSession, data_dir: str, at: str) -> DataFrame:
    s = PR.states_at(catalog(spark, data_dir), PR.utc(at)).where("ok")
    return FR.teme_to_earth_fixed(s)


def earth_fixed_states(spark: SparkSession, data_dir: str, at: str = "2024-01-01T06:00:00Z") -> DataFrame:
    """Earth-fixed position and inertial speed of every current object at one instant."""
    return _earth_fixed_at(spark, data_dir, at).select("sat_no", "ts", "x_km", "y_km", "z_km", "speed_km_s")


def geodetic_states(spark: SparkSession, data_dir: str, at: str = "2024-01-01T06:00:00Z") -> DataFrame:
    """Geodetic longitude, latitude and altitude (WGS-84) of every current object at one instant."""
    g = FR.geodetic(_earth_fixed_at(spark, data_dir, at))
    return g.select("sat_no", "ts", "lon_rad", "lat_rad", "alt_km")


def snapshot(spark: SparkSession, data_dir: str, at: str = "2023-12-15T00:00:00Z") -> DataFrame:
    """The whole current catalog at one instant: Earth-fixed position, speed and geodetic position."""
    g = FR.geodetic(_earth_fixed_at(spark, data_dir, at))
    return g.select("sat_no", "name", "ts", "x_km", "y_km", "z_km", "speed_km_s", "lon_rad", "lat_rad", "alt_km")


def ephemeris_of(spark: SparkSession, cat: DataFrame, start: str, step_sec: int, hours: float) -> DataFrame:
    """Earth-fixed ephemeris of a catalog on a regular grid; failed samples are left out."""
    e = PR.ephemeris_teme(cat, PR.utc(start), step_sec, hours).where("ok")
    return FR.teme_to_earth_fixed(e).select("sat_no", "name", "seq_no", "ts", "x_km", "y_km", "z_km", "speed_km_s")


def ephemeris(spark: SparkSession, data_dir: str, start: str = DAY_START, step_sec: int = 3600, hours: float = 24) -> DataFrame:
    """Earth-fixed position and speed of every current object on an hourly grid over one day.

    The ephemeris is stored as a Parquet table in the shared folder, so the
    pair jobs built on it propagate once and join stored rows.
    """
    return store_table(ephemeris_of(spark, catalog(spark, data_dir), start, step_sec, hours), "ephemeris")


def decayed_objects(spark: SparkSession, data_dir: str, start: str = DAY_START, step_sec: int = 3600, hours: float = 24) -> DataFrame:
    """Current objects whose model fails at some grid instant, with the first failure and failure count."""
    e = PR.ephemeris_teme(catalog(spark, data_dir), PR.utc(start), step_sec, hours)
    radius = F.sqrt(F.col("x_km") ** 2 + F.col("y_km") ** 2 + F.col("z_km") ** 2)
    failed = e.where(~F.col("ok") | (radius < F.lit(C.EARTH_RADIUS_KM)))
    return failed.groupBy("sat_no").agg(
        F.min("ts").alias("first_failed_ts"), F.count("*").cast("int").alias("failed_steps")
    )


def target_screening(
    spark: SparkSession, data_dir: str, target: int = 99999, max_km: float = 200.0,
    start: str = DAY_START, step_sec: int = 3600, hours: float = 24,
) -> DataFrame:
    """Every object within ``max_km`` of one target at any grid instant: least distance, its time and hits."""
    e = ephemeris(spark, data_dir, start, step_sec, hours)
    d = P.distances_from(e.withColumn("ts", F.col("ts")), ["seq_no", "ts"], target).where(F.col("distance_km") <= max_km)
    best = F.min_by(F.col("ts"), F.struct("distance_km", "ts"))
    return d.groupBy("sat_no").agg(
        F.min("distance_km").alias("min_km"), best.alias("min_ts"), F.count("*").cast("int").alias("hits")
    )


def close_passes_from_catalog(
    spark: SparkSession, data_dir: str, max_km: float = 200.0,
    start: str = DAY_START, step_sec: int = 3600, hours: float = 24,
) -> DataFrame:
    """Every pair of current objects within ``max_km`` at the same grid instant."""
    e = ephemeris(spark, data_dir, start, step_sec, hours)
    c = P.close_passes(e, ["seq_no"], max_km, with_names=False)
    return c.select("seq_no", "ts", "sat_a", "sat_b", "distance_km")


def time_of_closest_approach(
    spark: SparkSession, data_dir: str, max_km: float = 50.0,
    start: str = DAY_START, step_sec: int = 3600, hours: float = 24,
) -> DataFrame:
    """Refine each close sample to the instant of least distance within one step either side."""
    cat = store_table(catalog(spark, data_dir), "catalog")
    e = store_table(ephemeris_of(spark, cat, start, step_sec, hours), "ephemeris")
    c = P.close_passes(e, ["seq_no"], max_km, with_names=False).select("seq_no", "ts", "sat_a", "sat_b", F.col("distance_km").alias("sample_km"))
    elems = cat.select("sat_no", *PR.ELEMENT_INPUTS)
    a = elems.select(*[F.col(c).alias(("a_" + c) if c != "sat_no" else "sat_a") for c in elems.columns])
    b = elems.select(*[F.col(c).alias(("b_" + c) if c != "sat_no" else "sat_b") for c in elems.columns])
    rows = c.join(a, "sat_a").join(b, "sat_b")
    refined = PR.refine_closest_approach(rows, window_s=float(step_sec), scan_step_s=10.0)
    return refined.select(
        "seq_no", "sat_a", "sat_b", "sample_km", "tca",
        F.least(F.col("miss_km"), F.col("sample_km")).alias("miss_km"),
    )


def ingest_element_sets(deliveries: DataFrame, elements_path: str, quarantine_path: str) -> None:
    """Append new valid sets to the typed table and quarantine invalid ones; keyed by set_id."""
    import orbitkit.sinks.tables as TB

    decoded = store_table(C.decode_elements(C.distinct_sets(deliveries)), "decoded-sets")
    good = decoded.where("valid").select(
        "set_id", "sat_no", "name", "epoch_ts", "fetched_at", "source", *[c for c in C.ELEMENT_COLUMNS if c not in ("name", "sat_no", "epoch_ts", "checksum_ok")],
        "line0", "line1", "line2",
    )
    TB.append_new(good, elements_path, ["set_id"])
    bad = decoded.where(~F.col("valid")).select(
        "set_id", "sat_no", "name", "fetched_at", "source", "line0", "line1", "line2", "reason"
    )
    TB.append_new(bad, quarantine_path, ["set_id"])


def element_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental ingest of delivered sets, read back from the typed and quarantine tables."""
    import os

    from orbitkit.session import shared_dir

    root = shared_dir(spark, "element-ingest")
    good_path, bad_path = os.path.join(root, "elements"), os.path.join(root, "quarantine")
    ingest_element_sets(element_sets(spark, data_dir), good_path, bad_path)
    good = spark.read.parquet(good_path).select("set_id", "sat_no", "name", "epoch_ts", "fetched_at", "source", F.lit(True).alias("valid"))
    bad = spark.read.parquet(bad_path).select(
        "set_id", "sat_no", "name", F.lit(None).cast("timestamp").alias("epoch_ts"), "fetched_at", "source", F.lit(False).alias("valid")
    )
    return good.unionByName(bad)


CATALOG_TABLE_KEYS = ["sat_no"]
CATALOG_TABLE_ORDER = ["epoch_ts", "fetched_at", "set_id"]


def upsert_catalog(decoded_batch: DataFrame, root: str) -> str:
    """Merge one batch of decoded delivered sets into the current-catalog table under ``root``."""
    from orbitkit.sinks.tables import merge_latest

    latest = C.latest_valid(
        decoded_batch, CATALOG_TABLE_ORDER, ["set_id", "name", "epoch_ts", "fetched_at", "line1", "line2"]
    )
    return merge_latest(latest, root, CATALOG_TABLE_KEYS, CATALOG_TABLE_ORDER)


def current_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deliveries month by month as upserts into a current-catalog table; return the final table.

    The sets are decoded once into a stored table carrying the delivery
    month; each month's upsert then reads only its rows (the month filter
    reaches the Parquet scan) and merges them into the catalog table.
    """
    from orbitkit.session import shared_dir
    from orbitkit.sinks.tables import read_current

    root = shared_dir(spark, "catalog-upsert")
    decoded = C.decode_elements(element_sets(spark, data_dir)).select(
        "set_id", "sat_no", "name", "epoch_ts", "fetched_at", "valid",
        E.rstrip_ws(F.col("line1")).alias("line1"), E.rstrip_ws(F.col("line2")).alias("line2"),
        F.date_format(F.convert_timezone(None, F.lit("UTC"), F.col("fetched_at")), "yyyy-MM").alias("batch"),
    )
    stored = store_table(decoded, "decoded-deliveries")
    months = [r[0] for r in stored.select("batch").distinct().orderBy("batch").collect()]
    for m in months:
        upsert_catalog(stored.where(F.col("batch") == m), root)
    return read_current(spark, root)


# ---------------------------------------------------------------- oracle SQL (DuckDB)
# Statements of what the validation and catalog queries return,
# over the input tables registered as views under their own names.

# Checks over a relation s0 holding raw lines as l1, l2 (trailing white space removed) and line0.
ELEMENT_CHECKS_CTE = r"""
s1 AS (
  SELECT *,
    CASE WHEN regexp_matches(substr(l1, 69, 1), '^[0-9]$')
      THEN CAST(substr(l1, 69, 1) AS INTEGER) = list_sum(list_transform(regexp_extract_all(translate(substr(l1, 1, 68), '-', '1'), '[0-9]'), lambda x: CAST(x AS INTEGER))) % 10
      ELSE false END AS ck1,
    CASE WHEN regexp_matches(substr(l2, 69, 1), '^[0-9]$')
      THEN CAST(substr(l2, 69, 1) AS INTEGER) = list_sum(list_transform(regexp_extract_all(translate(substr(l2, 1, 68), '-', '1'), '[0-9]'), lambda x: CAST(x AS INTEGER))) % 10
      ELSE false END AS ck2,
    trim(substr(l1, 19, 2)) AS f_epoch_year, trim(substr(l1, 21, 12)) AS f_epoch_day,
    trim(substr(l1, 34, 10)) AS f_ndot, trim(substr(l1, 45, 8)) AS f_nddot, trim(substr(l1, 54, 8)) AS f_bstar,
    trim(substr(l1, 63, 1)) AS f_eph, trim(substr(l1, 65, 4)) AS f_elno,
    trim(substr(l1, 10, 8)) AS f_desig, trim(substr(l1, 10, 2)) AS f_ly, trim(substr(l1, 12, 3)) AS f_ln,
    trim(substr(l2, 9, 8)) AS f_inc, trim(substr(l2, 18, 8)) AS f_raan, trim(substr(l2, 27, 7)) AS f_ecc,
    trim(substr(l2, 35, 8)) AS f_argp, trim(substr(l2, 44, 8)) AS f_ma, trim(substr(l2, 53, 11)) AS f_mm,
    trim(substr(l2, 64, 5)) AS f_rev
  FROM s0
),
s2 AS (
  SELECT *,
    CASE
      WHEN l1 IS NULL OR l2 IS NULL THEN 'missing_line'
      WHEN length(l1) <> 69 OR length(l2) <> 69 THEN 'length'
      WHEN NOT (starts_with(l1, '1 ') AND starts_with(l2, '2 ')) THEN 'prefix'
      WHEN NOT regexp_matches(substr(l1, 3, 5), '^[0-9]{5}$') OR substr(l1, 3, 5) <> substr(l2, 3, 5) THEN 'number'
      WHEN NOT (ck1 AND ck2) THEN 'checksum'
      WHEN NOT (
        (f_desig = '' OR (regexp_matches(f_ly, '^[+-]?[0-9]+$') AND regexp_matches(f_ln, '^[+-]?[0-9]+$')))
        AND regexp_matches(f_epoch_year, '^[+-]?[0-9]+$')
        AND regexp_matches(f_epoch_day, '^[0-9]{1,3}(\.[0-9]*)?$') AND TRY_CAST(split_part(f_epoch_day, '.', 1) AS INTEGER) >= 1
        AND regexp_matches(f_ndot, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
        AND regexp_matches(f_nddot, '^[+-]?\.?[0-9]+[+-][0-9]$')
        AND regexp_matches(f_bstar, '^[+-]?\.?[0-9]+[+-][0-9]$')
        AND regexp_matches(f_eph, '^[+-]?[0-9]+$') AND regexp_matches(f_elno, '^[+-]?[0-9]+$')
        AND regexp_matches(f_inc, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
        AND regexp_matches(f_raan, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
        AND regexp_matches(f_ecc, '^[0-9]+$')
        AND regexp_matches(f_argp, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
        AND regexp_matches(f_ma, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
        AND regexp_matches(f_mm, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
        AND regexp_matches(f_rev, '^[+-]?[0-9]+$')
      ) THEN 'field'
    END AS reason
  FROM s1
)
"""

# Epoch instant of a checked row, from its epoch year and day fields.
EPOCH_SQL = r"""make_timestamptz(CASE WHEN CAST(f_epoch_year AS INTEGER) >= 57 THEN 1900 ELSE 2000 END + CAST(f_epoch_year AS INTEGER), 1, 1, 0, 0, 0, 'UTC')
      + to_microseconds(CAST((CAST(split_part(f_epoch_day, '.', 1) AS BIGINT) - 1) * 86400000000
          + round(CAST('0.' || split_part(f_epoch_day, '.', 2) || '0' AS DECIMAL(38, 18)) * 86400000000) AS BIGINT))"""

VALID_SETS_CTE = r"""
s0 AS (
  SELECT DISTINCT ON (set_id) set_id, source, fetched_at, line0,
    regexp_replace(line1, '\s+$', '') AS l1, regexp_replace(line2, '\s+$', '') AS l2
  FROM element_sets
),
""" + ELEMENT_CHECKS_CTE + r""",
valid_sets AS (
  SELECT set_id, source, fetched_at, line0, l1 AS line1, l2 AS line2,
    CAST(substr(l1, 3, 5) AS INTEGER) AS sat_no,
    regexp_replace(substr(line0, 2), '^\s+|\s+$', '', 'g') AS name,
    """ + EPOCH_SQL + r""" AS epoch_ts,
    CAST(f_mm AS DOUBLE) AS mean_motion_rev_day, CAST('0.' || f_ecc AS DOUBLE) AS eccentricity
  FROM s2 WHERE reason IS NULL
),
current_catalog AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sat_no ORDER BY epoch_ts DESC, fetched_at DESC, set_id DESC) AS rn
    FROM valid_sets
  ) WHERE rn = 1
)
"""

INVALID_SET_COUNTS_SQL = "WITH " + VALID_SETS_CTE + r"""
SELECT source, reason, count(*) AS sets FROM s2 WHERE reason IS NOT NULL GROUP BY source, reason
"""

CURRENT_CATALOG_UPSERT_SQL = "WITH " + VALID_SETS_CTE + r"""
SELECT sat_no, set_id, name, epoch_ts, fetched_at, line1, line2 FROM current_catalog
"""

NAME_CONFLICTS_SQL = "WITH " + VALID_SETS_CTE + r"""
SELECT upper(name) AS name, count(DISTINCT sat_no) AS objects, list_sort(list(DISTINCT sat_no)) AS sat_nos
FROM current_catalog WHERE name IS NOT NULL GROUP BY upper(name) HAVING count(DISTINCT sat_no) >= 2
"""

ORBIT_REGIMES_SQL = "WITH " + VALID_SETS_CTE + r"""
, o AS (
  SELECT sat_no, 1440.0 / mean_motion_rev_day AS period_min,
    pow(398600.8 * pow(86400.0 / (2 * pi() * mean_motion_rev_day), 2), 1.0 / 3.0) AS a_km, eccentricity AS e
  FROM current_catalog
)
SELECT sat_no, period_min, a_km, a_km * (1 - e) - 6378.135 AS perigee_km, a_km * (1 + e) - 6378.135 AS apogee_km,
  CASE WHEN period_min >= 225 THEN 'deep' ELSE 'near' END AS model
FROM o
"""

INT_RE = r"'^[+-]?[0-9]+$'"
DOUBLE_RE = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
EXPONENT_RE = r"'^([+-]?)\.?([0-9]+)([+-][0-9])$'"


def _int_sql(f: str) -> str:
    return f"CASE WHEN regexp_matches({f}, {INT_RE}) THEN CAST({f} AS INTEGER) END"


def _double_sql(f: str) -> str:
    return f"CASE WHEN regexp_matches({f}, {DOUBLE_RE}) THEN CAST({f} AS DOUBLE) END"


def _exponent_sql(f: str) -> str:
    return (
        f"CASE WHEN regexp_matches({f}, {EXPONENT_RE}) THEN CAST(regexp_extract({f}, {EXPONENT_RE}, 1) || '0.' || "
        f"regexp_extract({f}, {EXPONENT_RE}, 2) AS DOUBLE) * pow(10.0, CAST(regexp_extract({f}, {EXPONENT_RE}, 3) AS DOUBLE)) END"
    )


PARSE_ELEMENT_SETS_SQL = "WITH " + VALID_SETS_CTE + f"""
SELECT set_id,
  regexp_replace(substr(line0, 2), '^\\s+|\\s+$', '', 'g') AS name,
  CASE WHEN regexp_matches(trim(substr(l1, 3, 5)), '^[0-9]+$') THEN CAST(trim(substr(l1, 3, 5)) AS INTEGER) END AS sat_no,
  nullif(trim(substr(l1, 8, 1)), '') AS classification,
  {_int_sql("f_ly")} AS launch_year,
  {_int_sql("f_ln")} AS launch_no,
  nullif(trim(substr(l1, 15, 3)), '') AS launch_piece,
  CASE WHEN regexp_matches(f_epoch_year, {INT_RE}) AND regexp_matches(f_epoch_day, '^[0-9]{{1,3}}(\\.[0-9]*)?$')
    AND TRY_CAST(split_part(f_epoch_day, '.', 1) AS BIGINT) >= 1 THEN """ + EPOCH_SQL + f""" END AS epoch_ts,
  {_double_sql("f_epoch_day")} AS epoch_day,
  {_double_sql("f_ndot")} AS ndot,
  {_exponent_sql("f_nddot")} AS nddot,
  {_exponent_sql("f_bstar")} AS bstar,
  {_int_sql("f_elno")} AS element_no,
  {_double_sql("f_inc")} AS inclination_deg,
  {_double_sql("f_raan")} AS raan_deg,
  CASE WHEN regexp_matches(f_ecc, '^[0-9]+$') THEN CAST('0.' || f_ecc AS DOUBLE) END AS eccentricity,
  {_double_sql("f_argp")} AS arg_perigee_deg,
  {_double_sql("f_ma")} AS mean_anomaly_deg,
  {_double_sql("f_mm")} AS mean_motion_rev_day,
  {_int_sql("f_rev")} AS rev_no,
  coalesce(length(l1) = 69 AND length(l2) = 69 AND ck1 AND ck2, false) AS checksum_ok
FROM s2
"""

ELEMENT_FEED_INGEST_SQL = "WITH " + VALID_SETS_CTE + r"""
SELECT s2.set_id,
  CASE WHEN regexp_matches(trim(substr(s2.l1, 3, 5)), '^[0-9]+$') THEN CAST(trim(substr(s2.l1, 3, 5)) AS INTEGER) END AS sat_no,
  regexp_replace(substr(s2.line0, 2), '^\s+|\s+$', '', 'g') AS name,
  v.epoch_ts, s2.fetched_at, s2.source, s2.reason IS NULL AS valid
FROM s2 LEFT JOIN valid_sets v ON s2.set_id = v.set_id
"""

DUPLICATE_ELEMENT_SETS_SQL = r"""
WITH r AS (
  SELECT regexp_replace(line1, '\s+$', '') AS line1, regexp_replace(line2, '\s+$', '') AS line2, set_id, fetched_at
  FROM element_sets WHERE line1 IS NOT NULL AND line2 IS NOT NULL
)
SELECT line1, line2,
  CASE WHEN regexp_matches(trim(substr(line1, 3, 5)), '^[0-9]+$') THEN CAST(trim(substr(line1, 3, 5)) AS INTEGER) END AS sat_no,
  count(DISTINCT set_id) AS set_ids, count(*) AS deliveries, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM r GROUP BY line1, line2 HAVING count(DISTINCT set_id) >= 2
"""
