"""Days fetched more than once: a tile's newer answer replaces its older one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfeed.sources import lake
from roadfeed.sources.responses import as_incidents_coordinates, as_incidents_data, incidents_of, with_body_parts
from roadfeed.streaming.landing import in_dates


def _newest(answers: DataFrame) -> DataFrame:
    last = F.max(F.struct("fetched_at", "response_id", "server", "incident_texts"))
    return answers.groupBy("snapshot_date", "tile_id").agg(last.alias("last")).select("snapshot_date", "tile_id", "last.*")


def standing_answers(responses: DataFrame) -> DataFrame:
    """Per snapshot date and tile, the incidents list of the answer fetched last.

    Only a successful response with an incidents list is an answer; an empty
    list is one too. Replayed landings don't matter: the greatest row is the
    same however often it was landed.
    """
    return _newest(with_body_parts(responses).where("outcome = 'ok' AND incident_texts IS NOT NULL"))


def rerun_snapshot_days(responses: DataFrame, root: str) -> DataFrame:
    """Store the standing incidents of every answered date below ``root``, and return their cells.

    ``responses`` may be the new landings alone: answers of earlier runs are kept
    in ``answers`` and stand until the same tile answers again. The date's stored
    ``incidents_data`` and ``incidents_coordinates`` are replaced, also when no
    incident is left; all other dates stay. Running it again on the same
    landings changes nothing.
    """
    spark, path = responses.sparkSession, f"{root}/answers"
    new = standing_answers(responses).checkpoint()
    dates = [row["snapshot_date"] for row in new.select("snapshot_date").distinct().collect()]
    earlier = lake.read_snapshots(spark, path, new.schema, missing_ok=True).where(in_dates(dates))
    # The write replaces folders that the earlier answers are read from.
    answers = _newest(new.unionByName(earlier)).checkpoint()
    lake.write_snapshots(answers, path)
    incidents = incidents_of(answers, "tile_id")
    emptied = answers.groupBy("snapshot_date").agg(F.max(F.size("incident_texts")).alias("most")).where("most = 0")
    dates = [row["snapshot_date"] for row in emptied.collect()]
    for name, rows in (("incidents_data", as_incidents_data(incidents)), ("incidents_coordinates", as_incidents_coordinates(incidents))):
        lake.write_snapshots(rows, f"{root}/{name}")
        lake.empty_snapshots(rows, f"{root}/{name}", dates)
    return incidents.select(
        "response_id", "pos", "snapshot_date", "tile_id", F.col("incident.properties.id").alias("id"), "lon", "lat"
    )
