"""Views of the incident lake over time: event lists, incident lifecycles
and day-to-day changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def incident_events(incidents_data: DataFrame) -> DataFrame:
    """One row per element of each row's event list; null or empty lists give
    none."""
    return incidents_data.select(
        "snapshot_date", "id", F.posexplode("events").alias("pos", "event")
    ).select(
        "snapshot_date", "id", F.col("pos").cast("bigint").alias("pos"),
        F.col("event.code").alias("code"), F.col("event.description").alias("description"),
        F.col("event.iconCategory").alias("event_icon_category"),
    )


def incident_lifecycles(incidents_data: DataFrame) -> DataFrame:
    """Per incident id: first and last snapshot seen, distinct days, rows and
    the least start text. Days are counted from one row per (id, day), so
    no distinct aggregate is needed."""
    per_day = (
        incidents_data.where(F.col("id").isNotNull())
        .groupBy("id", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("n"), F.min("startTime").alias("start"))
    )
    return per_day.groupBy("id").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).alias("days_seen"),
        F.sum("n").cast("bigint").alias("rows"),
        F.min("start").alias("first_start_text"),
    )


def snapshot_changes(incidents_data: DataFrame) -> DataFrame:
    """Each snapshot against the previous one present: ids new, gone, kept.

    A date whose rows all lack an id counts as a snapshot without ids. Each
    (id, day) pair meets the previous day's pair in one join on (id, previous
    day); per-day counts come from combinable aggregates.
    """
    pairs = incidents_data.select("snapshot_date", "id").distinct()
    sizes = pairs.groupBy("snapshot_date").agg(F.count("id").alias("active_ids"))
    in_order = Window.orderBy("snapshot_date")  # one row per day
    days = sizes.select(
        "*",
        F.lag("snapshot_date").over(in_order).alias("previous_date"),
        F.lag("active_ids").over(in_order).alias("previous_ids"),
    ).where(F.col("previous_date").isNotNull())
    known = pairs.where(F.col("id").isNotNull())
    earlier = known.select(F.col("snapshot_date").alias("previous_date"), "id")
    kept = (
        known.join(days.select("snapshot_date", "previous_date"), "snapshot_date")
        .join(earlier, ["previous_date", "id"], "left_semi")
        .groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("kept"))
    )
    kept_ids = F.coalesce(F.col("kept"), F.lit(0))
    return days.join(kept, "snapshot_date", "left").select(
        "snapshot_date", "previous_date", "active_ids",
        (F.col("active_ids") - kept_ids).alias("new_ids"),
        (F.col("previous_ids") - kept_ids).alias("gone_ids"),
        kept_ids.alias("kept_ids"),
    )
