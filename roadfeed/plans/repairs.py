"""Incidents that a day's snapshot lacks only because the requests for their tiles failed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadfeed.sources import lake
from roadfeed.sources.responses import as_incidents_coordinates, as_incidents_data, incidents_of, with_body_parts


def _answers(responses: DataFrame) -> DataFrame:
    return with_body_parts(responses).where("outcome = 'ok' AND incident_texts IS NOT NULL")


def missed_snapshots(responses: DataFrame) -> DataFrame:
    """Per id and missed date: the sightings before and after it.

    A date between two sightings counts as missed when none of the tiles that ever
    returned the id answered on it. If one answered without the id, the incident
    was over or absent that day.
    """
    ids = F.transform("incident_texts", lambda text: F.from_json(text, "properties struct<id: string>")["properties"]["id"])
    answered = _answers(responses).select("tile_id", "snapshot_date", F.explode_outer(ids).alias("id")).distinct().checkpoint()
    seen = answered.where("id IS NOT NULL")
    following = F.lead("snapshot_date").over(Window.partitionBy("id").orderBy("snapshot_date"))
    gaps = seen.select("id", "snapshot_date").distinct().withColumn("seen_after", following).where(F.date_diff("seen_after", "snapshot_date") > 1)
    days = F.explode(F.sequence(F.date_add("snapshot_date", 1), F.date_sub("seen_after", 1)))
    gaps = gaps.select("id", F.col("snapshot_date").alias("seen_before"), "seen_after", days.alias("snapshot_date"))
    absent = gaps.join(seen.select("id", "tile_id").distinct(), "id").join(answered.select("tile_id", "snapshot_date").distinct(), ["tile_id", "snapshot_date"], "left_semi")
    return gaps.join(absent.select("id", "snapshot_date").distinct(), ["id", "snapshot_date"], "left_anti").select(
        "snapshot_date", "id", "seen_before", "seen_after"
    )


def fill_missed_snapshots(responses: DataFrame, root: str) -> DataFrame:
    """Store the missed incidents below ``root``, apart from fetched ones, and return them.

    ``restored_incidents_data`` and ``restored_incidents_coordinates`` hold each one
    as it was last reported before, under the missed date, in the form of the
    fetched tables. ``missed_snapshots`` lists them.
    """
    missed = missed_snapshots(responses)
    lake.write_table(missed, f"{root}/missed_snapshots")
    missed = lake.read_stored(responses.sparkSession, f"{root}/missed_snapshots", missed.schema)
    incidents = incidents_of(_answers(responses), "fetched_at").withColumn("id", F.col("incident.properties.id"))
    wanted = missed.select("id", F.col("seen_before").alias("snapshot_date")).distinct()
    report = F.struct("response_id", "server", "incident", "lon", "lat")
    last = incidents.join(wanted, ["id", "snapshot_date"], "left_semi").groupBy("id", F.col("snapshot_date").alias("seen_before")).agg(
        F.max_by(report, F.struct("fetched_at", "response_id", "pos")).alias("last")
    )
    restored = missed.select("id", "seen_before", "snapshot_date").join(last, ["id", "seen_before"]).select("last.*", "snapshot_date")
    lake.write_table(as_incidents_data(restored), f"{root}/restored_incidents_data")
    lake.write_table(as_incidents_coordinates(restored), f"{root}/restored_incidents_coordinates")
    return missed
