"""Joins by distance on a sphere, as equi-joins.

``pairs_within`` cuts the sphere into bands of latitude as high as the search
distance, and each band into cells at least that wide at its own latitude. A
point can only have partners in its own band and the two beside it, in the
cells that its search circle crosses; the exact distance then decides. Cells
are numbered around the whole band, so the 180° meridian is no border, and near
a pole a band has few cells.

``nearest`` has no search distance. Places are summed up in squares of several
sizes, each with the box around its places. Every point starts with the
largest squares and moves on to smaller ones inside them, and keeps only those
that can hold a place as near as the nearest one so far.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadfeed.functions.sphere import EARTH_KM, distance_km

#: Sides of the squares, in degrees, from the first to the last step of a nearest-neighbour search.
SQUARES = (32.0, 8.0, 2.0, 0.5, 0.125)
#: Places this much farther than the nearest count as equally near.
TIE_KM = 0.001


def _cells_in_band(band: Column, degrees: float) -> Column:
    """Cells of a band: as many as fit its circle of latitude nearest to a pole."""
    pole_side = F.greatest(F.abs(band * degrees - 90), F.abs((band + 1) * degrees - 90))
    return F.greatest(F.floor(360 / degrees * F.cos(F.radians(F.least(pole_side, F.lit(90.0))))), F.lit(1))


def _cell(lon: Column, cells: Column) -> Column:
    return F.floor((lon + 180) / 360 * cells)


def pairs_within(left: DataFrame, right: DataFrame, km: float, on: list[str]) -> DataFrame:
    """Pairs of rows with equal ``on`` columns and at most ``km`` between their ``lon`` and ``lat``.

    Both sides need finite coordinates. Columns of the right side other than
    ``on`` must have names of their own, but for lon and lat, which are dropped;
    ``distance_km`` is added.
    """
    degrees = math.degrees(km / EARTH_KM) * (1 + 1e-9)
    band = F.floor((F.col("lat") + 90) / degrees)
    places = right.withColumn("_band", band).withColumn("_cell", F.pmod(_cell(F.col("lon"), _cells_in_band(F.col("_band"), degrees)), _cells_in_band(F.col("_band"), degrees)))
    places = places.withColumnsRenamed({"lon": "_lon", "lat": "_lat"})
    # Half the width of the search circle in degrees of longitude; around a pole it is the whole band.
    width = math.sin(math.radians(degrees)) / F.cos(F.radians("lat"))
    reach = F.when((width < 1) & (F.abs("lat") + degrees < 90), F.degrees(F.asin(F.least(width, F.lit(1.0)))) * (1 + 1e-9)).otherwise(180.0)
    bands = left.withColumn("_band", F.explode(F.sequence(band - 1, band + 1))).withColumn("_cells", _cells_in_band(F.col("_band"), degrees))
    first = _cell(F.col("lon") - reach, F.col("_cells"))
    last = F.least(_cell(F.col("lon") + reach, F.col("_cells")), first + F.col("_cells") - 1)
    searched = bands.withColumn("_cell", F.explode(F.sequence(first, last))).withColumn("_cell", F.pmod("_cell", "_cells"))
    found = searched.join(places, [*on, "_band", "_cell"])
    found = found.withColumn("distance_km", distance_km(F.col("lon"), F.col("lat"), F.col("_lon"), F.col("_lat")))
    return found.where(F.col("distance_km") <= km).drop("_band", "_cell", "_cells", "_lon", "_lat")


def _square(size: float) -> Column:
    return F.struct(F.floor((F.col("lon") + 180) / size).alias("x"), F.floor((F.col("lat") + 90) / size).alias("y"))


def _filled_squares(places: DataFrame, size: float, inside: float | None) -> DataFrame:
    """Squares with places: the next larger square, the middle of the box around the places, and the km from it to the corners at most."""
    box = places.groupBy(_square(size).alias("_square"), (_square(inside) if inside else F.lit(0)).alias("_outer")).agg(
        F.min("lon").alias("w"), F.max("lon").alias("e"), F.min("lat").alias("s"), F.max("lat").alias("n")
    )
    half = F.radians(F.sqrt(F.pow(F.col("e") - F.col("w"), 2) + F.pow(F.col("n") - F.col("s"), 2)) / 2) * EARTH_KM
    return box.select("_square", "_outer", ((F.col("w") + F.col("e")) / 2).alias("_lon"), ((F.col("s") + F.col("n")) / 2).alias("_lat"), half.alias("_half"))


def nearest(points: DataFrame, places: DataFrame) -> DataFrame:
    """For each distinct (lon, lat) of ``points``, the nearest (lon, lat) of ``places``, however far.

    Adds near_lon, near_lat and distance_km. Of places at most TIE_KM farther than
    the nearest, the smallest by lon, then lat, is named; the distance is the
    nearest one's. Without places the result is empty.
    """
    point = Window.partitionBy("lon", "lat")
    places = places.select("lon", "lat").distinct()
    found, outer = points.select("lon", "lat").distinct().withColumn("_square", F.lit(0)), None
    for size in SQUARES:
        squares = _filled_squares(places, size, outer)
        found = found.withColumnRenamed("_square", "_outer").join(squares, "_outer")
        middle = distance_km(F.col("lon"), F.col("lat"), F.col("_lon"), F.col("_lat"))
        found = found.select("lon", "lat", "_square", "_half", middle.alias("_middle"))
        found = found.withColumn("_farthest", F.min(F.col("_middle") + F.col("_half")).over(point))
        found = found.where(F.col("_middle") - F.col("_half") <= F.col("_farthest") + 2 * TIE_KM).select("lon", "lat", "_square")
        outer = size
    held = places.select(_square(outer).alias("_square"), F.col("lon").alias("near_lon"), F.col("lat").alias("near_lat"))
    near = found.join(held, "_square").drop("_square")
    near = near.withColumn("_km", distance_km(F.col("lon"), F.col("lat"), F.col("near_lon"), F.col("near_lat")))
    near = near.withColumn("distance_km", F.min("_km").over(point)).where(F.col("_km") <= F.col("distance_km") + TIE_KM)
    return near.groupBy("lon", "lat").agg(F.min(F.struct("near_lon", "near_lat")).alias("near"), F.min("distance_km").alias("distance_km")).select(
        "lon", "lat", "near.*", "distance_km"
    )
