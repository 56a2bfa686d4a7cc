"""Reports on how long incidents last: what was open at once, and how long roads were closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadfeed.functions.times import parse_feed_time
from roadfeed.operators.gaps import seconds_between
from roadfeed.plans.models import incident_locations

ROAD_CLOSED = 8


def _midnight(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def _countries(coordinates: DataFrame, zones: DataFrame, keys: list[str]) -> DataFrame:
    located = incident_locations(coordinates, zones).where("id IS NOT NULL AND country IS NOT NULL")
    return located.select(*keys, "country").distinct()


def active_incidents(incidents_data: DataFrame, coordinates: DataFrame, zones: DataFrame) -> DataFrame:
    """Incidents open in each country on each day, the most at one instant, and when that was first reached.

    An incident runs from its least start up to its greatest end over all
    snapshots; without an end, up to the end of the last day it was reported.
    Starts and ends are summed per instant before they are put in order, so a
    busy day costs no more than its distinct instants.
    """
    start, end = parse_feed_time(F.col("startTime")), parse_feed_time(F.col("endTime"))
    periods = (
        incidents_data.where("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min(start).alias("start"), F.max(end).alias("end"), F.max("snapshot_date").alias("last_seen"))
        .withColumn("end", F.coalesce("end", _midnight(F.date_add("last_seen", 1))))
        .where("end > start")
    )
    last_day = F.expr("CAST(end - INTERVAL 1 MICROSECOND AS DATE)")
    days = periods.join(_countries(coordinates, zones, ["id"]), "id").select(
        "country", "start", "end", F.explode(F.sequence(F.col("start").cast("date"), last_day)).alias("day")
    )
    opened = F.struct(F.greatest("start", _midnight(F.col("day"))).alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    closed = F.struct(F.col("end").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))
    changes = F.when(F.col("end").cast("date") == F.col("day"), F.array(opened, closed)).otherwise(F.array(opened))
    instants = (
        days.select("country", "day", F.inline(changes))
        .groupBy("country", "day", "at")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    running = F.sum(F.col("opened") - F.col("closed")).over(Window.partitionBy("country", "day").orderBy("at"))
    return (
        instants.withColumn("running", running)
        .groupBy("country", "day")
        .agg(F.sum("opened").alias("active"), F.min(F.struct((-F.col("running")).alias("fewer"), "at")).alias("peak"))
        .select("country", "day", "active", (-F.col("peak.fewer")).alias("peak_active"), F.col("peak.at").alias("peak_at"))
    )


def road_closure_time(incidents_data: DataFrame, coordinates: DataFrame, zones: DataFrame) -> DataFrame:
    """Seconds for which each road was closed per month, and the incidents that closed it.

    Closures that overlap or repeat count once. One that spans several months
    is split between them.
    """
    start, end = parse_feed_time(F.col("startTime")), parse_feed_time(F.col("endTime"))
    closures = (
        incidents_data.where((F.col("iconCategory") == ROAD_CLOSED) & F.col("id").isNotNull())
        .select("snapshot_date", "id", start.alias("start"), end.alias("end"), F.explode("roadNumbers").alias("road"))
        .where("end > start AND road IS NOT NULL")
        .join(_countries(coordinates, zones, ["snapshot_date", "id"]), ["snapshot_date", "id"])
        .select("country", "road", "id", "start", "end")
        .distinct()
    )
    months = F.expr("sequence(CAST(trunc(start, 'MM') AS DATE), CAST(end - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 MONTH)")
    parts = closures.withColumn("month", F.explode(months)).select(
        "country", "road", "month", "id",
        F.greatest("start", _midnight(F.col("month"))).alias("start"),
        F.least("end", _midnight(F.add_months("month", 1))).alias("end"),
    )
    earlier = Window.partitionBy("country", "road", "month").orderBy("start", "end", "id").rowsBetween(Window.unboundedPreceding, -1)
    covered_from = F.greatest("start", F.max("end").over(earlier))
    added = parts.withColumn("covered_from", covered_from).withColumn(
        "seconds", F.greatest(seconds_between(F.col("covered_from"), F.col("end")), F.lit(0))
    )
    return added.groupBy("country", "road", "month").agg(
        F.sum("seconds").cast("bigint").alias("closed_seconds"), F.countDistinct("id").alias("incidents")
    )
