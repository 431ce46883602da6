"""How crowded near-Earth space is, by altitude and latitude."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitkit.operators.catalog import EARTH_RADIUS_KM

ALTITUDE_KM = 50
LATITUDE_DEG = 10


def crowding(states: DataFrame, instants: int) -> DataFrame:
    """Objects and their mean number and density in each cell of 50 km by 10 degrees that any of them enters.

    ``states`` has one row (sat_no, x_km, y_km, z_km) per object and instant.
    Altitude is the distance from the centre less the equatorial radius, and
    latitude is geocentric.  A cell includes its lower edges.  Positions are
    first counted per cell and object, so little is shuffled however fine
    the grid is.
    """
    radius = F.sqrt(F.col("x_km") ** 2 + F.col("y_km") ** 2 + F.col("z_km") ** 2)
    seen = states.select("sat_no", radius.alias("r"), F.degrees(F.asin(F.col("z_km") / radius)).alias("latitude"))
    # The pole itself belongs to the last band.
    band = F.least(F.floor(F.col("latitude") / LATITUDE_DEG) * LATITUDE_DEG, F.lit(90 - LATITUDE_DEG)).cast("int")
    height = (F.floor((F.col("r") - EARTH_RADIUS_KM) / ALTITUDE_KM) * ALTITUDE_KM).cast("int")
    counted = seen.groupBy(height.alias("alt_from_km"), band.alias("lat_from_deg"), "sat_no").count()
    cells = counted.groupBy("alt_from_km", "lat_from_deg").agg(F.count("*").alias("objects"), (F.sum("count") / instants).alias("mean_objects"))

    def cube(edge: Column) -> Column:
        return F.pow(edge + EARTH_RADIUS_KM, 3)

    shell = cube(F.col("alt_from_km") + ALTITUDE_KM) - cube(F.col("alt_from_km"))
    belt = F.sin(F.radians(F.col("lat_from_deg") + LATITUDE_DEG)) - F.sin(F.radians("lat_from_deg"))
    return cells.withColumn("density_per_km3", F.col("mean_objects") / (2 * math.pi / 3 * shell * belt))
