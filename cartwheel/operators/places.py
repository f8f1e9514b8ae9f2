"""Places where several handsets dwell, joined from neighbouring busy locations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.geo import EARTH_RADIUS_KM, haversine_km
from cartwheel.operators.components import connected_components
from cartwheel.session import stored_once


def neighbouring_locations(locations: DataFrame, km: float) -> DataFrame:
    """``here, there``: all pairs of ``spot`` (a struct of lat, lng) at most ``km`` apart, each with itself too.

    Space is cut into cubes with sides of ``km``.  Points at most that far apart on the
    sphere lie in the same or in touching cubes, also across a pole or the date line.
    """
    lat, lng = F.radians("spot.lat"), F.radians("spot.lng")
    # Slightly larger than needed, so rounding never puts neighbours two cubes apart.
    cube = lambda axis: F.floor(axis * (EARTH_RADIUS_KM / (km * 1.000001))).cast("int")
    placed = locations.select("spot", cube(F.cos(lat) * F.cos(lng)).alias("x"), cube(F.cos(lat) * F.sin(lng)).alias("y"),
                              cube(F.sin(lat)).alias("z"))
    around = placed.withColumnRenamed("spot", "there")
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.array(*(F.col(axis) + step for step in (-1, 0, 1)))))
    near = haversine_km(F.col("here.lat"), F.col("here.lng"), F.col("there.lat"), F.col("there.lng")) <= km
    return (placed.withColumnRenamed("spot", "here").join(around, ["x", "y", "z"])
            .where((F.col("here") == F.col("there")) | near).select("here", "there"))


def dwell_places(hops: DataFrame, km: float = 1.0, min_handsets: int = 3) -> DataFrame:
    """Busy locations with the place they belong to, its size and its handsets.

    A handset dwells where its point is under a kilometre from the one before.  A
    location is busy when at least ``min_handsets`` dwell at it and at those within
    ``km`` of it, taken together; busy neighbours form one place, through any number
    of others.  A place is named by its smallest location.
    """
    if not 0 < km < math.pi * EARTH_RADIUS_KM:
        raise ValueError("km must be positive and less than half the way around the earth")
    dwellers = stored_once(hops.where("seq > 1 AND km < 1").select(F.struct("lat", "lng").alias("spot"), "user_id").distinct(), "dwellers")
    near = stored_once(neighbouring_locations(dwellers.select("spot").distinct(), km), "neighbours")
    # As many handsets as make a location busy tell all that its neighbours need to know.
    few = dwellers.withColumn("k", F.row_number().over(Window.partitionBy("spot").orderBy("user_id"))).where(F.col("k") <= min_handsets)
    busy = stored_once(near.join(few.withColumnRenamed("spot", "there"), "there").groupBy("here")
                       .agg(F.count_distinct("user_id").alias("n")).where(F.col("n") >= min_handsets).select("here"), "busy-locations")
    links = near.join(busy, "here", "left_semi").join(busy.withColumnRenamed("here", "there"), "there", "left_semi")
    parts = connected_components(links, "here", "there")
    placed = stored_once(busy.join(parts.withColumnRenamed("node", "here"), "here", "left")
                         .select(F.col("here").alias("spot"), F.coalesce("component", "here").alias("place")), "places")
    handsets = dwellers.join(placed, "spot").groupBy("place").agg(F.count_distinct("user_id").alias("n_handsets"))
    sizes = placed.groupBy("place").agg(F.count("*").alias("n_locations")).join(handsets, "place")
    return placed.join(sizes, "place").select(
        "spot.lat", "spot.lng", F.col("place.lat").alias("place_lat"), F.col("place.lng").alias("place_lng"), "n_locations", "n_handsets")
