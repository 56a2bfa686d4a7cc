"""Ingesting the landing zone as a stream.

Each micro-batch is first stored under its own (date, batch) folders
(rewriting the same folders if the batch is retried), then every snapshot
date the batch touches is rebuilt from all landings stored for that date.
A batch takes at most FILES_PER_BATCH new files; the rest follow in later ones.
Rebuilding a whole date makes replays, retries and batches split at any
point give the same tables as one batch over everything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadfeed.schemas import (
    DATE_OUTCOMES,
    INCIDENT_CELLS,
    INCIDENTS_COORDINATES,
    INCIDENTS_DATA,
    TILE_RESPONSES,
)
from roadfeed.sources import lake
from roadfeed.sources.responses import (
    as_incidents_coordinates,
    as_incidents_data,
    distinct_bodies,
    distinct_landings,
    incident_cells,
    landed_incidents,
    with_body_parts,
)

FILES_PER_BATCH = 1000


def read_landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    return spark.readStream.schema(TILE_RESPONSES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


class LakeLayout:
    """Folders of one lake root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.landing = f"{self.root}/landing"
        self.parsed = f"{self.root}/parsed_incidents"
        self.incidents_data = f"{self.root}/incidents_data"
        self.incidents_coordinates = f"{self.root}/incidents_coordinates"
        self.incident_cells = f"{self.root}/incident_cells"
        self.outcomes = f"{self.root}/response_outcomes"
        self.zones = f"{self.root}/zones"
        self.models = f"{self.root}/models"
        self.checkpoints = f"{self.root}/_checkpoints"


def store_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Keep the rows of one micro-batch, by snapshot date and batch.

    Only the (date, batch) folders of this batch are replaced, so a retried
    batch rewrites its own rows and nothing is stored twice; rebuilding a
    date later reads only that date's folders.
    """
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date", "batch_id")
        .parquet(path)
    )


def stored_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows kept by ``store_batch``, with their batch_id."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(path)


def touched_dates(stored: DataFrame, batch_id: int) -> list:
    """Snapshot dates of one stored batch, the null date last. They are folder
    names, so no column is read."""
    dates = stored.where(F.col("batch_id") == batch_id).select("snapshot_date").distinct().collect()
    return sorted((r["snapshot_date"] for r in dates), key=lambda date: (date is None, date))


def in_dates(dates: list) -> Column:
    """True for rows of these snapshot dates, of which one may be null."""
    known = F.coalesce(F.col("snapshot_date").isin([date for date in dates if date is not None]), F.lit(False))
    return known | F.col("snapshot_date").isNull() if None in dates else known


def store_outcomes(stored: DataFrame, path: str) -> DataFrame:
    """Replace the outcome counts of the snapshot dates in ``stored``; return them with the number of incidents."""
    slim = with_body_parts(stored).select("response_id", "snapshot_date", "outcome", "incident_count")
    outcomes = distinct_landings(slim).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("responses"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("ok", "malformed", "rate_limited", "failed")],
        F.coalesce(F.sum(F.when(F.col("outcome") == "ok", F.col("incident_count"))), F.lit(0)).alias("incidents"),
    )
    lake.write_snapshots(outcomes.drop("incidents"), path)
    return outcomes


def rebuild_dates(spark: SparkSession, layout: LakeLayout, dates: list) -> None:
    """Rewrite the snapshots of ``dates`` from every landing stored for them:
    incidents_data, incidents_coordinates, the per-incident cell view and the
    outcome counts per date. Other dates are left as they are, and a date
    without incidents ends up with none."""
    if not dates:
        return
    stored = stored_batches(spark, layout.landing, TILE_RESPONSES).where(in_dates(dates)).drop("batch_id")
    # None of the tables below has the course of an incident, which is most of its data.
    parsed = landed_incidents(distinct_bodies(stored)).drop("vertices").withColumn("incident", F.col("incident").dropFields("geometry"))
    lake.write_snapshots(parsed, layout.parsed)
    outcomes = store_outcomes(stored, layout.outcomes)
    filled = {r["snapshot_date"] for r in outcomes.where("incidents > 0").select("snapshot_date").collect()}
    lost = [date for date in dates if date not in filled]
    lake.empty_snapshots(parsed, layout.parsed, lost)
    incidents = lake.read_stored(spark, layout.parsed, parsed.schema).where(in_dates(dates))
    for rows, path in (
        (as_incidents_data(incidents), layout.incidents_data),
        (as_incidents_coordinates(incidents), layout.incidents_coordinates),
        (incident_cells(incidents), layout.incident_cells),
    ):
        lake.write_dates(rows, path)
        lake.empty_snapshots(rows, path, lost)


def ingest_landings(
    spark: SparkSession,
    landing_path: str,
    layout: LakeLayout,
    after_rebuild: Callable[[SparkSession, LakeLayout, list], None] | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
    query_name: str = "ingest_landings",
):
    """Run the ingest stream over everything landed so far and stop.

    Progress is kept in the layout's checkpoint folder, so a stopped run
    resumes where it left off. ``after_rebuild`` runs after each batch with
    the dates it rebuilt (the cache refresh and model rebuild hook).
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, layout.landing, batch_id)
        dates = touched_dates(stored_batches(spark, layout.landing, TILE_RESPONSES), batch_id)
        rebuild_dates(spark, layout, dates)
        if after_rebuild is not None and dates:
            after_rebuild(spark, layout, dates)

    stream = read_landing_stream(spark, landing_path, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{layout.checkpoints}/{query_name}")
        .trigger(availableNow=True)
        .queryName(query_name)
        .start()
    )
    query.awaitTermination()
    return query


def read_incident_cells(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    return lake.read_stored(spark, layout.incident_cells, INCIDENT_CELLS)


def read_incidents_data(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    return lake.read_stored(spark, layout.incidents_data, INCIDENTS_DATA)


def read_incidents_coordinates(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    return lake.read_stored(spark, layout.incidents_coordinates, INCIDENTS_COORDINATES)


def read_outcomes(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    return lake.read_stored(spark, layout.outcomes, DATE_OUTCOMES)
