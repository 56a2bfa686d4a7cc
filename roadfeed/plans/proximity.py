"""Reports by distance: jams near an accident, and countries of cells that the geocoder hasn't described."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfeed.functions.times import parse_feed_time
from roadfeed.operators.gaps import seconds_between
from roadfeed.operators.nearby import nearest, pairs_within
from roadfeed.plans.landings import ingested_incidents
from roadfeed.plans.zones import cell_servers

ACCIDENT, JAM = 1, 6


def jams_after_accidents(responses: DataFrame, km: float = 10.0, seconds: int = 7200) -> DataFrame:
    """Pairs of an accident and a jam that began near it, up to ``seconds`` later.

    Repeated sightings are dropped before the join, which meets only rows of
    neighbouring cells and of the same or the next span of ``seconds``. A pair seen
    several times keeps its least time and its least distance.
    """
    start = parse_feed_time(F.col("start_time_text"))
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    seen = (
        ingested_incidents(responses)
        .where(F.col("icon_category").isin(ACCIDENT, JAM))
        .select("id", "icon_category", seconds_between(epoch, start).alias("second"), "lon", "lat")
        .dropna()
        .distinct()
    )
    span = F.floor(F.col("second") / seconds)
    accidents = seen.where(F.col("icon_category") == ACCIDENT).select(
        F.col("id").alias("accident_id"), F.col("second").alias("accident_second"), "lon", "lat",
        F.explode(F.array(span, span + 1)).alias("span"),
    )
    jams = seen.where(F.col("icon_category") == JAM).select(F.col("id").alias("jam_id"), "second", "lon", "lat", span.alias("span"))
    after = F.col("second") - F.col("accident_second")
    followed = pairs_within(accidents, jams, km, ["span"]).where(after.between(0, seconds) & (F.col("accident_id") != F.col("jam_id")))
    return followed.groupBy("accident_id", "jam_id").agg(F.min(after).alias("seconds_after"), F.min("distance_km").alias("distance_km"))


def country_by_nearest_cell(coordinates: DataFrame, zones: DataFrame) -> DataFrame:
    """The country of the nearest cached cell for every cell that the cache lacks."""
    cached = zones.groupBy("lon", "lat").agg(F.min("country").alias("country"))
    unknown = cell_servers(coordinates).join(cached, ["lon", "lat"], "left_anti").select("lon", "lat", "rows")
    near = nearest(unknown, cached).join(cached.withColumnsRenamed({"lon": "near_lon", "lat": "near_lat"}), ["near_lon", "near_lat"])
    return near.join(unknown, ["lon", "lat"]).select("lon", "lat", "near_lon", "near_lat", "distance_km", "country", "rows")
