"""Incidents over all snapshots: one record per incident, and its reported state as validity periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadfeed.functions.labels import label_cause
from roadfeed.functions.times import parse_feed_time
from roadfeed.sources import lake
from roadfeed.sources.responses import landed_incidents

STATE = ["icon_category", "delay_category", "end_time"]


def _reported(incidents: DataFrame, cell: Column) -> DataFrame:
    times = [parse_feed_time(F.col(name)).alias(as_name) for name, as_name in (("startTime", "start_time"), ("endTime", "end_time"))]
    return incidents.where("id IS NOT NULL").select("id", "snapshot_date", *times, F.col("iconCategory").alias("icon_category"), cell.alias("cell"))


def landed_sightings(responses: DataFrame) -> DataFrame:
    """Every landed incident with an id: its date, times, cause code and cell. Replayed landings repeat theirs."""
    cell = F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull(), F.struct("lon", "lat"))
    return _reported(landed_incidents(responses).select("incident.properties.*", "snapshot_date", "lon", "lat"), cell)


def stored_sightings(incidents_data: DataFrame, coordinates: DataFrame) -> DataFrame:
    """The same for stored snapshots, with one row more per id and date that has a cell."""
    reported = _reported(incidents_data, F.lit(None).cast("struct<lon: double, lat: double>"))
    located = coordinates.where("id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL")
    cells = located.groupBy("id", "snapshot_date").agg(F.min(F.struct("lon", "lat")).alias("cell"))
    return reported.unionByName(cells.join(reported, ["id", "snapshot_date"], "left_semi"), allowMissingColumns=True)


def incident_register(sightings: DataFrame, zones: DataFrame) -> DataFrame:
    """One record per incident id from its sightings, which may name an id and date more than once.

    The start is the earliest ever reported. End and cause are those of the last
    day seen, the cell that of the last day with one; country and city are the
    cached ones of that cell.
    """
    days = sightings.groupBy("id", "snapshot_date").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.min("icon_category").alias("icon_category"), F.min("cell").alias("cell")
    )
    last = F.max(F.struct("snapshot_date", "end_time", "icon_category"))
    records = days.groupBy("id").agg(
        F.min("snapshot_date").alias("first_seen"), F.count("*").alias("days_seen"), F.min("start_time").alias("start_time"),
        last.alias("last"), F.max_by("cell", F.when(F.col("cell").isNotNull(), F.col("snapshot_date"))).alias("cell"),
    )
    places = zones.groupBy("lon", "lat").agg(F.min("country").alias("country"), F.min("city").alias("city"))
    cell = (F.col("cell.lon") == places["lon"]) & (F.col("cell.lat") == places["lat"])
    return records.join(places, cell, "left").select(
        "id", "first_seen", F.col("last.snapshot_date").alias("last_seen"), "days_seen", "start_time", "last.end_time",
        label_cause(F.col("last.icon_category")).alias("incident_cause"), "cell.lon", "cell.lat", "country", "city",
    )


def daily_states(incidents_data: DataFrame) -> DataFrame:
    """The state of every id on every snapshot date: smallest cause code, greatest delay class, latest valid end.

    A null id stands for the snapshot itself, so that a date without any id is still known.
    """
    states = incidents_data.groupBy("id", "snapshot_date").agg(
        F.min("iconCategory").alias("icon_category"), F.max("magnitudeOfDelay").alias("delay_category"),
        F.max(parse_feed_time(F.col("endTime"))).alias("end_time"),
    )
    return states.where("id IS NOT NULL").unionByName(
        incidents_data.select("snapshot_date").distinct(), allowMissingColumns=True
    ).select("id", "snapshot_date", *STATE)


def validity_periods(states: DataFrame) -> DataFrame:
    """Runs of successive snapshot dates on which an id had the same state."""
    dates = states.where("id IS NULL").select("snapshot_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")).alias("previous_date"))
    in_time = Window.partitionBy("id").orderBy("snapshot_date")
    state, marks = F.struct(*STATE), states.where("id IS NULL")
    known = states.where("id IS NOT NULL").join(dates, "snapshot_date")
    goes_on = (F.lag("snapshot_date").over(in_time) == F.col("previous_date")) & F.lag(state).over(in_time).eqNullSafe(state)
    runs = known.withColumn("run", F.sum(F.when(goes_on, 0).otherwise(1)).over(in_time)).groupBy("id", "run", *STATE)
    periods = runs.agg(F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"))
    snapshots = marks.select("id", F.col("snapshot_date").alias("valid_from"), F.col("snapshot_date").alias("valid_to"), *STATE)
    return periods.select("id", "valid_from", "valid_to", *STATE).unionByName(snapshots)


class IncidentHistory:
    """Validity periods stored below ``root``, one folder per ``valid_to`` date.

    A new snapshot touches two folders: periods that go on move from the previous
    date's to the new one's, in one write, so a stopped run changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root.rstrip('/')}/incident_history"

    def _rows(self) -> DataFrame:
        return self.spark.read.schema("id string, valid_from date, icon_category bigint, delay_category bigint, end_time timestamp_ntz, valid_to date").parquet(self.path)

    def build(self, incidents_data: DataFrame) -> None:
        """Replace the whole history by that of the given snapshots."""
        lake.write_clustered(validity_periods(daily_states(incidents_data)), self.path, "valid_to", ["id"])

    def latest_date(self) -> dt.date:
        return self._rows().agg(F.max("valid_to")).first()[0]

    def add(self, snapshot: DataFrame) -> None:
        """Add the rows of the next snapshot date. A date that the history has already passed is refused."""
        dates = [row[0] for row in snapshot.select("snapshot_date").distinct().limit(2).collect()]
        latest = self.latest_date()
        if len(dates) != 1 or dates[0] <= latest:
            raise ValueError(f"give the rows of one snapshot date after {latest}, not of {dates}")
        before = self._rows().where(F.col("valid_to") == F.lit(latest))
        states = daily_states(snapshot)
        same = F.col("new.id") == F.col("old.id")
        for name in STATE:
            same &= F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}"))
        joined = states.alias("new").join(before.alias("old"), same, "full")
        goes_on = F.col("new.snapshot_date").isNotNull()
        pick = lambda name: F.when(goes_on, F.col(f"new.{name}")).otherwise(F.col(f"old.{name}")).alias(name)
        started = F.coalesce("old.valid_from", "new.snapshot_date").alias("valid_from")
        rows = joined.select(pick("id"), started, *map(pick, STATE), F.coalesce("new.snapshot_date", "old.valid_to").alias("valid_to"))
        # The rows come from a folder that the write replaces. That folder keeps at least its snapshot's own row.
        lake.write_snapshots(rows.checkpoint(), self.path, "valid_to")

    def periods(self) -> DataFrame:
        """id, valid_from, valid_to and the state between them."""
        return self._rows().where("id IS NOT NULL").select("id", "valid_from", "valid_to", *STATE)
