"""Exact nearest neighbour on the sphere without comparing all pairs, however unevenly the points lie.

Points become unit vectors; the chord between two vectors grows with their
great-circle angle, so the nearest by chord is the nearest by angle.  Space is
divided into cubes whose side halves from level to level.  The smallest cube
around a station that also holds another station shows how far its nearest one
can be: no farther than the cube's diagonal, which is shorter than two sides.
So the station is compared with the 27 cubes around it one level up, and
nothing outside them can be nearer.  Where stations crowd, that level is fine,
and where they are rare it is coarse, so both are compared with few others.

Stations sharing exact coordinates collapse to one indexed point carrying its
two smallest keys: a query then takes the smallest key that is not its own,
so a pile of stations at one spot never produces pairs among themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.functions.geo import EARTH_RADIUS_KM, central_angle
from orrery.session import checkpoint_dir

LEVELS = 20  # the finest cubes are about 12 metres wide


def _unit(lat: str, lon: str) -> list[Column]:
    p, q = F.radians(lat), F.radians(lon)
    return [(F.cos(p) * F.cos(q)).alias("_ux"), (F.cos(p) * F.sin(q)).alias("_uy"), F.sin(p).alias("_uz")]


def _cells(level: Column) -> list[Column]:
    """The cube around a vector; at level 0 one cube holds the whole sphere, the far faces included."""
    count = F.pow(F.lit(2.0), level)
    return [F.least(F.floor((F.col(f"_u{axis}") + 1.0) / 2.0 * count), count.cast("long") - 1).alias(f"c{axis}")
            for axis in "xyz"]


def _same_key(a: str, b: str) -> Column:
    return F.col(f"{a}.stn").eqNullSafe(F.col(f"{b}.stn")) & F.col(f"{a}.wban").eqNullSafe(F.col(f"{b}.wban"))


def nearest_stations(stations: DataFrame) -> DataFrame:
    """For each distinct (stn, wban, lat, lon): the nearest station with another key.

    Ties go to the smallest (lat, lon), then (stn, wban) with nulls first.
    Stations with no other key get no row.
    """
    cube = ["level", "cx", "cy", "cz"]
    key = F.struct("stn", "wban").alias("key")
    st = stations.select("stn", "wban", "lat", "lon").distinct().select("lat", "lon", key)
    k1 = st.groupBy("lat", "lon").agg(F.min("key").alias("k1"))
    k2 = st.join(k1, ["lat", "lon"]).where(~_same_key("key", "k1")).groupBy("lat", "lon").agg(F.min("key").alias("k2"))
    checkpoint_dir(stations.sparkSession)
    points = k1.join(k2, ["lat", "lon"], "left").select("lat", "lon", "k1", "k2", *_unit("lat", "lon")).checkpoint()

    every = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    index = points.select("*", every).select("level", *_cells(F.col("level")), "lat", "lon", "k1", "k2")
    shared = (index.groupBy(*cube).agg(F.min("k1").alias("low"), F.max(F.coalesce("k2", "k1")).alias("high"))
              .where(~_same_key("low", "high")).select(*cube))
    # Cubes with other keys nest, so the finest of them around a place is the highest level that occurs.
    finest = (index.join(shared, cube, "left_semi").groupBy("lat", "lon").agg(F.max("level").alias("level"))
              .select("lat", "lon", F.greatest(F.col("level") - 1, F.lit(0)).alias("level")))

    around = finest.select("lat", "lon", "level", *_unit("lat", "lon")).select(
        "lat", "lon", "level", *_cells(F.col("level")))
    for axis in "xyz":
        cell = F.col(f"c{axis}")
        around = around.withColumn(f"c{axis}", F.explode(F.array(cell - 1, cell, cell + 1)))
    places = index.select(*cube, F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"), "k1", "k2")
    distance = central_angle(F.col("lat"), F.col("lon"), F.col("p_lat"), F.col("p_lon")) * EARTH_RADIUS_KM
    near = around.join(places, cube).select("lat", "lon", distance.alias("d"), "p_lat", "p_lon", "k1", "k2")
    other = F.when(_same_key("key", "k1"), F.col("k2")).otherwise(F.col("k1")).alias("other")
    nearest = F.min(F.struct("d", "p_lat", "p_lon", "other")).alias("best")
    best = (st.join(near, ["lat", "lon"]).select("lat", "lon", "key", "d", "p_lat", "p_lon", other)
            .where("other is not null").groupBy("lat", "lon", "key").agg(nearest))
    return best.select("key.stn", "key.wban", "lat", "lon", F.col("best.other.stn").alias("nearest_stn"),
                       F.col("best.other.wban").alias("nearest_wban"), F.col("best.d").alias("distance_km"))
