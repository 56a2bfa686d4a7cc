"""Running counters over the landing stream.

Each micro-batch leaves one slim row per landing, stored by snapshot date.
The dates it touches are then counted anew from all of their slim rows, each
response_id once. So landings may arrive in any order and however late, and
replays and retried batches change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadfeed.sources import lake
from roadfeed.sources.responses import distinct_landings, server_used, with_body_parts
from roadfeed.streaming.landing import (
    FILES_PER_BATCH,
    in_dates,
    read_landing_stream,
    store_batch,
    stored_batches,
    touched_dates,
)

LATE_AFTER_HOURS = 24

SNAPSHOT_COUNTS = (
    T.StructType().add("snapshot_date", "date").add("server_used", "string")
    .add("responses", "long").add("incidents", "long")
)
LANDING_DELAYS = (
    T.StructType().add("snapshot_date", "date").add("landed", "long").add("late", "long")
    .add("last_landed_at", "timestamp").add("needs_rebuild", "boolean")
)


def body_counts(landings: DataFrame) -> DataFrame:
    """A landing without its body: its endpoint, whether it is usable and its number of incidents."""
    return with_body_parts(landings).select(
        "response_id", "snapshot_date", server_used(F.col("server")).alias("server_used"),
        (F.col("outcome") == "ok").alias("ok"), F.coalesce("incident_count", F.lit(0)).alias("incidents"),
    )


def snapshot_counts(slim: DataFrame) -> DataFrame:
    """Incidents and parsable successful responses per (snapshot_date, endpoint)."""
    return (
        slim.where("ok")
        .groupBy("snapshot_date", "server_used")
        .agg(F.count(F.lit(1)).alias("responses"), F.sum("incidents").alias("incidents"))
    )


def landing_times(landings: DataFrame) -> DataFrame:
    return landings.select("response_id", "snapshot_date", "fetched_at", "landed_at")


def landing_delays(slim: DataFrame) -> DataFrame:
    """Per snapshot date: distinct landings, how many landed more than
    LATE_AFTER_HOURS after their fetch, and the last landing time."""
    late = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) > F.lit(LATE_AFTER_HOURS * 3_600_000_000)
    return (
        slim.groupBy("snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("landed"),
            F.count_if(late).alias("late"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .withColumn("needs_rebuild", F.col("late") > 0)
    )


def count_landings(
    spark: SparkSession,
    landing_path: str,
    root: str,
    slim: Callable[[DataFrame], DataFrame],
    counts: Callable[[DataFrame], DataFrame],
    schema: T.StructType,
    max_files_per_trigger: int,
) -> DataFrame:
    """Count everything landed so far and stop; return the table of counts.
    A later run goes on where this one ended."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = slim(batch)
        store_batch(rows, f"{root}/landings", batch_id)
        stored = stored_batches(spark, f"{root}/landings", rows.schema)
        dates = touched_dates(stored, batch_id)
        lake.write_snapshots(counts(distinct_landings(stored.where(in_dates(dates)))), f"{root}/counts")

    query = (
        read_landing_stream(spark, landing_path, max_files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return lake.read_snapshots(spark, f"{root}/counts", schema, missing_ok=True)


def stream_snapshot_counts(
    spark: SparkSession, landing_path: str, root: str, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    return count_landings(
        spark, landing_path, f"{root}/snapshot_counts", body_counts, snapshot_counts, SNAPSHOT_COUNTS, max_files_per_trigger
    )


def late_landings(
    spark: SparkSession, landing_path: str, root: str, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    return count_landings(
        spark, landing_path, f"{root}/late_landings", landing_times, landing_delays, LANDING_DELAYS, max_files_per_trigger
    )
