"""Audits of the landing zone: request outcomes per tile, malformed bodies,
replayed landings and incidents that yield no cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfeed.sources.responses import (
    incident_cells,
    landed_incidents,
    unlocatable,
    with_body_parts,
)


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Per (snapshot_date, tile): requests and how each ended.

    Bodies are classified before de-duplication, so the shuffle that drops
    replayed landings carries a few numbers per landing, not the bodies.
    """
    classified = with_body_parts(responses).select(
        "snapshot_date", "tile_id", "response_id", "outcome", "attempts",
        F.when(F.col("outcome") == "ok", F.coalesce(F.col("incident_count"), F.lit(0))).alias("incidents"),
    ).dropDuplicates(["response_id"])
    return classified.groupBy("snapshot_date", "tile_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("outcome") == "ok").alias("ok"),
        F.count_if(F.col("outcome") == "malformed").alias("malformed"),
        F.count_if(F.col("outcome") == "rate_limited").alias("rate_limited"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
        F.coalesce(F.sum("incidents"), F.lit(0)).cast("bigint").alias("incidents"),
        F.max("attempts").alias("max_attempts"),
    )


def malformed_responses(responses: DataFrame) -> DataFrame:
    """Successful landings whose body is missing or is not a JSON object with
    an incidents list."""
    bad = with_body_parts(responses).where(
        (F.col("status") == 200) & F.col("incident_texts").isNull()
    ).select(
        "response_id", "tile_id", "snapshot_date", "landed_at",
        F.length("body").cast("bigint").alias("body_chars"),
    )
    return bad.dropDuplicates(["response_id"])


def replayed_landings(responses: DataFrame) -> DataFrame:
    """Response ids landed more than once, whether the copies are identical,
    and the date and tile of the earliest-landed copy.

    Copies are compared through a SHA-256 fingerprint of the whole row
    (nulls encoded apart from every value), so the grouping shuffles a few
    fixed-size values per landing rather than bodies, and needs no distinct
    aggregate: the copies are identical when the least and greatest
    fingerprints agree.
    """
    # JSON text keeps milliseconds only, so times go in as microseconds.
    values = [
        F.unix_micros(name).alias(name) if kind == "timestamp" else F.col(name) for name, kind in responses.dtypes
    ]
    fingerprint = F.sha2(F.to_json(F.struct(*values)), 256)
    first = F.min(F.struct("landed_at", "snapshot_date", "tile_id"))
    per_id = responses.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(fingerprint).alias("low"),
        F.max(fingerprint).alias("high"),
        first.alias("first"),
    )
    return per_id.where(F.col("copies") > 1).select(
        "response_id", F.col("copies").cast("bigint").alias("copies"),
        (F.col("low") == F.col("high")).alias("identical"),
        F.col("first.snapshot_date").alias("snapshot_date"), F.col("first.tile_id").alias("tile_id"),
    )


def ingested_incidents(responses: DataFrame) -> DataFrame:
    """Every incident of the successful landings with its cell. Those of replayed
    landings are dropped after parsing, so that no body is shuffled."""
    return incident_cells(landed_incidents(responses)).dropDuplicates(["response_id", "pos"])


def unlocatable_incidents(responses: DataFrame) -> DataFrame:
    """Landed incidents whose geometry gives no usable cell."""
    return unlocatable(landed_incidents(responses)).dropDuplicates(["response_id", "pos"])
