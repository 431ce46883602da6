"""Element-set decoding, validation and the current catalog.

Every operator takes and returns DataFrames.  Decoding is pure column
expressions, so it stays in whole-stage code generation and filters on the
result push down to the scan.  The current catalog is one keyed
aggregation (``max_by`` with map-side partial aggregation), which stays
balanced even when one catalog number carries a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitkit.functions import elements as E

# Order of validation checks; a set's reason is the first check it fails.
REASONS = ["missing_line", "length", "prefix", "number", "checksum", "field"]

ELEMENT_COLUMNS = [
    "name", "sat_no", "classification", "launch_year", "launch_no", "launch_piece",
    "epoch_ts", "epoch_day", "ndot", "nddot", "bstar", "element_no",
    "inclination_deg", "raan_deg", "eccentricity", "arg_perigee_deg",
    "mean_anomaly_deg", "mean_motion_rev_day", "rev_no", "checksum_ok",
]


def decode_elements(df: DataFrame, line0: str = "line0", line1: str = "line1", line2: str = "line2") -> DataFrame:
    """Add typed element fields, ``checksum_ok``, ``reason`` and ``valid`` to rows of raw lines.

    Lines lose trailing white space first.  Fields are trimmed and null when
    blank or unparseable.  ``reason`` names the first failed check of
    :data:`REASONS` and is null for a valid set.

    Decoding runs as a few stacked projections (raw slices, then typed
    values, then checks) so each slice is computed once per row inside
    whole-stage code generation.  Callers should not filter on ``valid``
    directly below an aggregation: the optimizer would inline every stage
    into one uncompiled filter.  Order by it inside the aggregate instead,
    or filter a stored or cached result.
    """
    c = F.col
    staged = df.select("*", E.rstrip_ws(c(line1)).alias("_l1"), E.rstrip_ws(c(line2)).alias("_l2"))
    a, b = c("_l1"), c("_l2")

    slices = {f"_s1_{k}": (a, pos, width) for k, (pos, width) in E.LINE1_FIELDS.items()}
    slices.update({f"_s2_{k}": (b, pos, width) for k, (pos, width) in E.LINE2_FIELDS.items()})
    slices["_s1_designator"] = (a, 10, 8)
    staged = staged.select(
        "*",
        *[F.trim(F.substring(line, pos, width)).alias(name) for name, (line, pos, width) in slices.items()],
        F.substring(a, 3, 5).alias("_raw_no1"),
        F.substring(b, 3, 5).alias("_raw_no2"),
        F.length(a).alias("_len1"),
        F.length(b).alias("_len2"),
        E.checksum_body(a).alias("_body1"),
        E.checksum_body(b).alias("_body2"),
        F.substring(a, 69, 1).alias("_last1"),
        F.substring(b, 69, 1).alias("_last2"),
        E.name_from_line0(c(line0)).alias("name"),
    )
    staged = staged.select(
        "*",
        E.checksum_holds(c("_body1"), c("_last1")).alias("_ck1"),
        E.checksum_holds(c("_body2"), c("_last2")).alias("_ck2"),
    )

    def typed(name, kind):
        s = F.when(c(name) != "", c(name))
        if kind == "int":
            return F.when(s.rlike(r"^[+-]?\d+$"), s.try_cast("int"))
        if kind == "digits":
            return F.when(s.rlike(r"^\d+$"), s.try_cast("int"))
        if kind == "double":
            return F.when(s.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), s.try_cast("double"))
        if kind == "implied":
            return F.when(s.rlike(r"^\d+$"), F.concat(F.lit("0."), s).try_cast("double"))
        if kind == "exponent":
            pattern = r"^([+-]?)\.?(\d+)([+-]\d)$"
            mantissa = F.concat(F.regexp_extract(s, pattern, 1), F.lit("0."), F.regexp_extract(s, pattern, 2))
            return F.when(s.rlike(pattern), mantissa.try_cast("double") * F.pow(F.lit(10.0), F.regexp_extract(s, pattern, 3).try_cast("double")))
        return s

    day = c("_s1_epoch_day")
    staged = staged.select(
        "*",
        typed("_s1_sat_no", "digits").alias("sat_no"),
        typed("_s1_classification", "text").alias("classification"),
        typed("_s1_launch_year", "int").alias("launch_year"),
        typed("_s1_launch_no", "int").alias("launch_no"),
        typed("_s1_launch_piece", "text").alias("launch_piece"),
        typed("_s1_epoch_year", "int").alias("epoch_year"),
        typed("_s1_epoch_day", "double").alias("epoch_day"),
        F.when(day.rlike(r"^\d{1,3}(\.\d*)?$"), day).alias("_day_text"),
        typed("_s1_ndot", "double").alias("ndot"),
        typed("_s1_nddot", "exponent").alias("nddot"),
        typed("_s1_bstar", "exponent").alias("bstar"),
        typed("_s1_ephemeris_type", "int").alias("ephemeris_type"),
        typed("_s1_element_no", "int").alias("element_no"),
        typed("_s2_inclination_deg", "double").alias("inclination_deg"),
        typed("_s2_raan_deg", "double").alias("raan_deg"),
        typed("_s2_eccentricity", "implied").alias("eccentricity"),
        typed("_s2_arg_perigee_deg", "double").alias("arg_perigee_deg"),
        typed("_s2_mean_anomaly_deg", "double").alias("mean_anomaly_deg"),
        typed("_s2_mean_motion_rev_day", "double").alias("mean_motion_rev_day"),
        typed("_s2_rev_no", "int").alias("rev_no"),
        (
            (c("_s1_designator") == "")
            | (typed("_s1_launch_year", "int").isNotNull() & typed("_s1_launch_no", "int").isNotNull())
        ).alias("_designator_ok"),
    )
    staged = staged.select("*", E.epoch_from_parts(c("epoch_year"), c("_day_text")).alias("epoch_ts"))

    lengths_ok = (c("_len1") == E.LINE_LENGTH) & (c("_len2") == E.LINE_LENGTH)
    prefix_ok = a.startswith("1 ") & b.startswith("2 ")
    number_ok = c("_raw_no1").rlike(r"^\d{5}$") & (c("_raw_no1") == c("_raw_no2"))
    checksum_ok = c("_ck1") & c("_ck2")
    required = [
        "epoch_year", "epoch_ts", "ndot", "nddot", "bstar", "ephemeris_type", "element_no",
        "inclination_deg", "raan_deg", "eccentricity", "arg_perigee_deg", "mean_anomaly_deg",
        "mean_motion_rev_day", "rev_no",
    ]
    fields_ok = c("_designator_ok")
    for name in required:
        fields_ok = fields_ok & c(name).isNotNull()
    reason = (
        F.when(a.isNull() | b.isNull(), F.lit("missing_line"))
        .when(~lengths_ok, F.lit("length"))
        .when(~prefix_ok, F.lit("prefix"))
        .when(~number_ok, F.lit("number"))
        .when(~checksum_ok, F.lit("checksum"))
        .when(~fields_ok, F.lit("field"))
    )
    staged = staged.select(
        "*",
        reason.alias("reason"),
        F.coalesce(lengths_ok & checksum_ok, F.lit(False)).alias("checksum_ok"),
    )
    out = staged.withColumn("valid", c("reason").isNull())
    helpers = [x for x in out.columns if x.startswith("_")]
    return out.drop(*helpers)


def distinct_sets(element_sets: DataFrame) -> DataFrame:
    """One row per ``set_id``; equal ids are exact re-deliveries."""
    return element_sets.dropDuplicates(["set_id"])


def parse_element_sets(element_sets: DataFrame) -> DataFrame:
    """Typed fields of every distinct delivered set, with checksum and parse flags."""
    decoded = decode_elements(distinct_sets(element_sets))
    return decoded.select("set_id", *ELEMENT_COLUMNS)


def latest_valid(decoded: DataFrame, order_cols: list[str], keep: list[str]) -> DataFrame:
    """Per catalog number, the valid set that is greatest by ``order_cols``.

    ``max_by`` aggregates partially on the map side, so a catalog number that
    holds a large share of all rows costs one small partial row per task
    rather than one oversized group.
    Validity is the first ordering key, so a number whose sets are all
    invalid ends with an invalid winner and is dropped after the
    aggregation, where the filter is cheap.
    """
    ordering = F.struct(F.col("valid"), *[F.col(k) for k in order_cols])
    winner = F.max_by(F.struct(F.col("valid").alias("_valid"), *[F.col(k) for k in keep]), ordering)
    agg = decoded.where(F.col("sat_no").isNotNull()).groupBy("sat_no").agg(winner.alias("_w"))
    return agg.where(F.col("_w._valid")).select("sat_no", *[F.col("_w")[k].alias(k) for k in keep if k != "sat_no"])


def current_catalog(element_sets: DataFrame) -> DataFrame:
    """The newest valid element set per catalog number.

    Newest means the latest epoch, then the latest ``fetched_at``, then the
    largest ``set_id``.  The result carries the typed fields needed for
    propagation plus the trimmed lines.
    """
    decoded = decode_elements(element_sets).withColumn("line1", E.rstrip_ws(F.col("line1"))).withColumn(
        "line2", E.rstrip_ws(F.col("line2"))
    )
    keep = [
        "set_id", "name", "epoch_ts", "fetched_at", "line1", "line2",
        "ndot", "nddot", "bstar", "inclination_deg", "raan_deg", "eccentricity",
        "arg_perigee_deg", "mean_anomaly_deg", "mean_motion_rev_day",
    ]
    return latest_valid(decoded, ["epoch_ts", "fetched_at", "set_id"], keep)


def merge_into_catalog(existing: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """Upsert a batch of delivered sets into a current catalog.

    Both inputs carry raw lines (``line0``, ``line1``, ``line2``) with
    ``set_id`` and ``fetched_at``; ``existing`` may also be a previous result
    of :func:`current_catalog` re-decoded.  A row is replaced only by a set
    with a newer (epoch, fetched_at, set_id), so applying batches in any
    order gives the same table.
    """
    incoming = current_catalog(deliveries)
    if existing is None:
        return incoming
    both = existing.unionByName(incoming)
    winner = F.max_by(F.struct(*[F.col(k) for k in both.columns if k != "sat_no"]), F.struct("epoch_ts", "fetched_at", "set_id"))
    return both.groupBy("sat_no").agg(winner.alias("_w")).select("sat_no", "_w.*")


def invalid_set_counts(element_sets: DataFrame) -> DataFrame:
    """Distinct invalid sets per source and first failed check.

    Copies of a set id are identical, so they share a reason; counting
    distinct ids after decoding shuffles only three small columns.
    """
    decoded = decode_elements(element_sets)
    counts = decoded.groupBy("source", "reason").agg(F.count_distinct("set_id").alias("sets"), F.max("valid").alias("_valid"))
    return counts.where(~F.col("_valid")).select("source", "reason", "sets")


def duplicate_element_sets(element_sets: DataFrame) -> DataFrame:
    """Same lines delivered under two or more set ids, with delivery counts and time span."""
    rows = element_sets.where(F.col("line1").isNotNull() & F.col("line2").isNotNull()).select(
        E.rstrip_ws(F.col("line1")).alias("line1"),
        E.rstrip_ws(F.col("line2")).alias("line2"),
        "set_id",
        "fetched_at",
    )
    grouped = rows.groupBy("line1", "line2").agg(
        F.count_distinct("set_id").alias("set_ids"),
        F.count("*").alias("deliveries"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    return grouped.where(F.col("set_ids") >= 2).select(
        "line1", "line2", E.digits_field(F.col("line1"), 3, 5).alias("sat_no"),
        "set_ids", "deliveries", "first_fetched", "last_fetched",
    )


def name_conflicts(catalog: DataFrame) -> DataFrame:
    """Names (compared case-insensitively) held by two or more catalog numbers."""
    named = catalog.where(F.col("name").isNotNull()).select(F.upper(F.col("name")).alias("name"), "sat_no")
    grouped = named.groupBy("name").agg(
        F.count_distinct("sat_no").alias("objects"),
        F.array_sort(F.collect_set("sat_no")).alias("sat_nos"),
    )
    return grouped.where(F.col("objects") >= 2)


# WGS-72 gravitational parameter (km^3/s^2) and equatorial radius (km).
MU_KM3_S2 = 398600.8
EARTH_RADIUS_KM = 6378.135
DEEP_SPACE_PERIOD_MIN = 225.0


def orbit_regimes(catalog: DataFrame) -> DataFrame:
    """Period, semi-major axis, perigee and apogee heights, and the applicable model."""
    n = F.col("mean_motion_rev_day")
    e = F.col("eccentricity")
    period = F.lit(1440.0) / n
    a_km = F.pow(F.lit(MU_KM3_S2) * F.pow(F.lit(86400.0) / (F.lit(2 * 3.141592653589793) * n), 2), F.lit(1.0 / 3.0))
    out = catalog.select("sat_no", period.alias("period_min"), a_km.alias("a_km"), e.alias("_e"))
    return out.select(
        "sat_no",
        "period_min",
        "a_km",
        (F.col("a_km") * (1 - F.col("_e")) - EARTH_RADIUS_KM).alias("perigee_km"),
        (F.col("a_km") * (1 + F.col("_e")) - EARTH_RADIUS_KM).alias("apogee_km"),
        F.when(F.col("period_min") >= DEEP_SPACE_PERIOD_MIN, F.lit("deep")).otherwise(F.lit("near")).alias("model"),
    )
