"""Reference-frame conversions as Spark column expressions.

TEME positions are rotated to an Earth-fixed frame about the z axis by
Greenwich mean sidereal time (IAU 1982), taking UT1 as UTC and ignoring
polar motion.  Geodetic coordinates use the WGS-84 ellipsoid and Bowring's
iteration, exact to well under a millimetre.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitkit.functions.binding import let

TWO_PI = 2.0 * math.pi
J2000_UNIX_MICROS = 946_728_000_000_000  # 2000-01-01T12:00:00Z
MICROS_PER_CENTURY = 36525.0 * 86_400e6

# WGS-84 ellipsoid.
WGS84_A = 6378.137
WGS84_F = 1.0 / 298.257223563
WGS84_B = WGS84_A * (1.0 - WGS84_F)
WGS84_E2 = WGS84_F * (2.0 - WGS84_F)
WGS84_EP2 = (WGS84_A**2 - WGS84_B**2) / WGS84_B**2


def gmst_rad(ts: Column) -> Column:
    """Greenwich mean sidereal time (IAU 1982) in radians, in [0, 2pi)."""
    tut1 = (F.unix_micros(ts) - F.lit(J2000_UNIX_MICROS)).cast("double") / F.lit(MICROS_PER_CENTURY)
    seconds = (
        F.lit(-6.2e-6) * tut1 * tut1 * tut1
        + F.lit(0.093104) * tut1 * tut1
        + F.lit(876600.0 * 3600.0 + 8640184.812866) * tut1
        + F.lit(67310.54841)
    )
    return F.pmod(seconds * F.lit(TWO_PI / 86400.0), F.lit(TWO_PI))


def speed(df: DataFrame) -> DataFrame:
    """Add the scalar inertial speed from the TEME velocity."""
    v = F.sqrt(F.col("vx_km_s") ** 2 + F.col("vy_km_s") ** 2 + F.col("vz_km_s") ** 2)
    return df.withColumn("speed_km_s", v)


def teme_to_earth_fixed(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Rotate ``x_km, y_km`` about z by GMST at ``ts_col``; add ``speed_km_s`` from the TEME velocity first."""
    df = speed(df)
    g = gmst_rad(F.col(ts_col))
    c, s = F.cos(g), F.sin(g)
    x, y = F.col("x_km"), F.col("y_km")
    return df.select(
        *[col for col in df.columns if col not in ("x_km", "y_km")],
        (c * x + s * y).alias("x_km"),
        (-s * x + c * y).alias("y_km"),
    )


def geodetic(df: DataFrame) -> DataFrame:
    """Add ``lon_rad`` in [0, 2pi) east, geodetic ``lat_rad`` and ``alt_km`` above WGS-84 from Earth-fixed x, y, z.

    Latitude comes from three rounds of Bowring's iteration, which settle to
    well under a millimetre from the surface to far beyond geostationary
    orbit.  Each round is bound once, so a filter on the result stays as
    small as the result itself.
    """
    a, b, e2, ep2 = WGS84_A, WGS84_B, WGS84_E2, WGS84_EP2

    def latitude(p: Column, reduced: Column) -> Column:
        up = p["z"] + F.lit(ep2 * b) * F.pow(F.sin(reduced), F.lit(3.0))
        return F.atan2(up, p["r"] - F.lit(e2 * a) * F.pow(F.cos(reduced), F.lit(3.0)))

    def reduced(lat: Column) -> Column:
        return F.atan2(F.lit(b) * F.sin(lat), F.lit(a) * F.cos(lat))

    def position(p: Column, lat: Column) -> Column:
        # The projection on the normal also holds on the polar axis.
        sine = F.sin(lat)
        alt = p["r"] * F.cos(lat) + p["z"] * sine - F.lit(a) * F.sqrt(F.lit(1.0) - F.lit(e2) * sine * sine)
        return F.struct(lat.alias("lat"), alt.alias("alt"))

    def solve(p: Column) -> Column:
        first = F.atan2(F.lit(a) * p["z"], F.lit(b) * p["r"])
        second = let(first, lambda t: reduced(latitude(p, t)))
        third = let(second, lambda t: reduced(latitude(p, t)))
        return let(let(third, lambda t: latitude(p, t)), lambda lat: position(p, lat))

    x, y, z = F.col("x_km"), F.col("y_km"), F.col("z_km")
    found = let(F.struct(F.sqrt(x * x + y * y).alias("r"), z.alias("z")), solve)
    out = df.select("*", F.pmod(F.atan2(y, x), F.lit(TWO_PI)).alias("lon_rad"), found.alias("_geodetic"))
    return out.select("*", F.col("_geodetic.lat").alias("lat_rad"), F.col("_geodetic.alt").alias("alt_km")).drop("_geodetic")
