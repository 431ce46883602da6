"""Passes of objects over a station on the ground, from stored segments of their paths."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitkit.functions.binding import let, with_stored
from orbitkit.functions.polynomials import root, shifted, slope, terms, value
from orbitkit.operators.encounters import SLICE_DEGREE, approach, monotone_parts, part_of, path_terms, seconds_of, slices, squared_distance
from orbitkit.operators.frames import WGS84_A, WGS84_E2
from orbitkit.operators.intervals import numbered
from orbitkit.operators.segments import AXES, DEGREE


def station_frame(lat_deg: float, lon_deg: float, height_km: float) -> tuple[list[float], list[float]]:
    """Earth-fixed position of a station on the WGS-84 ellipsoid, and the direction of its vertical."""
    lat, lon = math.radians(lat_deg), math.radians(lon_deg)
    up = [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    normal = WGS84_A / math.sqrt(1 - WGS84_E2 * up[2] ** 2)
    return [(normal + height_km) * up[0], (normal + height_km) * up[1], (normal * (1 - WGS84_E2) + height_km) * up[2]], up


def station_passes(segments: DataFrame, lat_deg: float, lon_deg: float, height_km: float = 0.0) -> DataFrame:
    """Every unbroken time in which an object stands above a station's horizon.

    Rows are (sat_no, pass_no, rise_ts, set_ts, max_elevation_deg).
    Elevation is measured from the plane normal to the ellipsoid's
    vertical, without refraction.  Passes that are under way when an
    object's segments begin or end are cut there.

    The height above that plane is a polynomial too.  Slices in which it
    neither ends above zero nor turns downwards are dropped before anything
    is solved.
    """
    place, up = station_frame(lat_deg, lon_deg, height_km)
    seen = {axis: [F.col(axis)[0] - place[a], *terms(F.col(axis), DEGREE)[1:]] for a, axis in enumerate(AXES)}
    above = [sum((up[a] * seen[axis][k] for a, axis in enumerate(AXES[1:], 1)), up[0] * seen[AXES[0]][k]) for k in range(DEGREE + 1)]
    # Here x, y and z are polynomials of a whole segment, seen from the station.
    stored = {**{axis[0]: F.array(*seen[axis]) for axis in AXES}, "above": F.array(*above)}
    risen = with_stored(segments, **stored).drop(*AXES)
    ends = slices(risen).select("*", part_of("", F.col("begin")).alias("u0"), part_of("", F.col("finish")).alias("u1"), seconds_of("").alias("seconds"))
    heights = terms(F.col("above"), DEGREE)
    u0, u1 = F.col("u0"), F.col("u1")
    visible = ends.where((value(heights, u0) > 0) | (value(heights, u1) > 0) | ((slope(heights, u0) > 0) & (slope(heights, u1) < 0)))
    local = {axis[0]: shifted(F.col(axis[0]), u0, F.col("seconds"), DEGREE, SLICE_DEGREE) for axis in AXES}
    paths = visible.select("sat_no", "begin", "finish", F.inline(F.array(F.struct(*[path.alias(name) for name, path in local.items()]))))

    def height(at: Column) -> Column:
        x, y, z = (value(p, at) * up[a] for a, p in enumerate(path_terms()))
        return x + y + z

    def climb(at: Column) -> Column:
        x, y, z = (slope(p, at) * up[a] for a, p in enumerate(path_terms()))
        return x + y + z

    def lift(at: Column) -> Column:
        """Has the sign of the change of the elevation."""
        return climb(at) * squared_distance(at) - height(at) * approach(at)

    def elevation(at: Column) -> Column:
        return F.degrees(F.asin(F.least(F.lit(1.0), height(at) / F.sqrt(squared_distance(at)))))

    parts = monotone_parts(paths, climb)
    low, high = F.col("low"), F.col("high")
    parts = parts.select("*", height(low).alias("low_km"), height(high).alias("high_km")).where(F.greatest("low_km", "high_km") > 0)
    crossing = root(height, low, high)
    rise = F.when(F.col("low_km") < 0, crossing).otherwise(low)
    fall = F.when(F.col("high_km") < 0, crossing).otherwise(high)
    parts = with_stored(parts, rise=rise, fall=fall)
    low, high = F.col("rise"), F.col("fall")
    peak = F.when((lift(low) > 0) & (lift(high) < 0), let(root(lift, low, high), elevation))
    parts = parts.select(
        "sat_no",
        *[(F.col("begin") + F.round(end * 1e6).cast("long")).alias(name) for end, name in ((low, "begin"), (high, "finish"))],
        F.greatest(elevation(low), elevation(high), peak).alias("elevation"),
    )
    found = numbered(parts, ["sat_no"]).groupBy("sat_no", F.col("number").alias("pass_no"))
    return found.agg(
        F.timestamp_micros(F.min("begin")).alias("rise_ts"), F.timestamp_micros(F.max("finish")).alias("set_ts"), F.max("elevation").alias("max_elevation_deg")
    )
