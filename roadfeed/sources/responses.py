"""Landed incident API responses.

A landed response is one request result: status, attempts and the JSON body.
Bodies are parsed in two steps: first into a list of incident texts (which
also tells whether the body is valid JSON at all), then each incident on its
own, so one odd incident never hides the others of its response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfeed.functions.geometry import cell_of, normalize_vertices, vertex_count
from roadfeed.functions.json_text import with_json
from roadfeed.schemas import INCIDENT

def with_body_parts(responses: DataFrame) -> DataFrame:
    """Add ``body_valid`` (the body is one whole JSON value), ``incident_texts`` (the incidents
    list, one JSON text per element, null when the body has no list),
    ``incident_count`` and ``outcome``.

    outcome is ``ok`` (200 with a JSON body), ``malformed`` (200 with no
    usable body), ``rate_limited`` (429) or ``failed`` (any other status or a
    connection error).
    """
    outcome = (
        F.when((F.col("status") == 200) & F.col("_parsed.valid"), F.lit("ok"))
        .when(F.col("status") == 200, F.lit("malformed"))
        .when(F.col("status") == 429, F.lit("rate_limited"))
        .otherwise(F.lit("failed"))
    )
    texts = F.col("_parsed.value.incidents")
    return (
        with_json(responses, "body", "incidents array<string>", "_parsed")
        .withColumn("body_valid", F.col("_parsed.valid"))
        .withColumn("incident_texts", texts)
        .withColumn("incident_count", F.when(texts.isNotNull(), F.size(texts)).cast("bigint"))
        .withColumn("outcome", outcome)
        .drop("_parsed")
    )


def server_used(server: Column) -> Column:
    """The endpoint a request goes through: US only when asked for, else EU."""
    return F.when(server == F.lit("US"), F.lit("US")).otherwise(F.lit("EU"))


def landed_incidents(responses: DataFrame) -> DataFrame:
    """One row per element of the incidents list of each successful response.

    Columns: response_id, pos, snapshot_date, server, incident (parsed
    struct), vertices (``array<array<double>>``), lon, lat (the 0.01 degree
    cell, null when no vertex has that number).
    """
    return incidents_of(with_body_parts(responses).where(F.col("outcome") == "ok"))


def incidents_of(answers: DataFrame, *kept: str) -> DataFrame:
    """``landed_incidents`` for bodies already split by ``with_body_parts``; ``kept`` names further columns to keep.

    Incidents and their vertices are parsed in generators, through which Spark
    pushes no filter: a condition on the cell doesn't parse the text again for
    each place where it names the vertices.
    """
    exploded = answers.select(
        "response_id", "snapshot_date", "server", *kept,
        F.posexplode("incident_texts").alias("pos", "incident_text"),
    )
    incident = F.from_json(F.col("incident_text"), INCIDENT)
    with_incident = exploded.select(
        "response_id", F.col("pos").cast("bigint").alias("pos"), "snapshot_date", "server", *kept,
        F.explode(F.array(incident)).alias("incident"),
    )
    vertices = normalize_vertices(F.col("incident.geometry.coordinates"))
    with_vertices = with_incident.select("*", F.explode(F.array(vertices)).alias("vertices"))
    lon, lat = cell_of(F.col("vertices"))
    return with_vertices.withColumn("lon", lon).withColumn("lat", lat)


def incident_cells(incidents: DataFrame) -> DataFrame:
    """The ingest view of landed incidents: ids, category, start text, cell."""
    return incidents.select(
        "response_id", "pos", "snapshot_date", "server",
        F.col("incident.properties.id").alias("id"),
        F.col("incident.properties.iconCategory").alias("icon_category"),
        F.col("incident.properties.startTime").alias("start_time_text"),
        "lon", "lat",
    )


def unlocatable(incidents: DataFrame) -> DataFrame:
    """Landed incidents whose geometry gives no cell on one axis or both."""
    return incidents.where(F.col("lon").isNull() | F.col("lat").isNull()).select(
        "response_id", "pos", "snapshot_date",
        F.col("incident.properties.id").alias("id"),
        F.coalesce(vertex_count(F.col("vertices")), F.lit(0)).cast("bigint").alias("vertices"),
    )


def as_incidents_data(incidents: DataFrame) -> DataFrame:
    """Landed incidents as incidents_data rows: the 16 properties, server and
    snapshot date."""
    return incidents.select("incident.properties.*", "server", "snapshot_date")


def as_incidents_coordinates(incidents: DataFrame) -> DataFrame:
    """Landed incidents as incidents_coordinates rows."""
    return incidents.select(
        F.col("incident.properties.id").alias("id"), "server", "lon", "lat", "snapshot_date"
    )


def distinct_landings(responses: DataFrame) -> DataFrame:
    """One row per response_id: a replayed landing repeats its row byte for
    byte, so any copy stands for all of them."""
    return responses.dropDuplicates(["response_id"])


# Ids of replayed landings sent to every task; more than that are joined by shuffles.
MOST_REPLAYS_SENT = 1_000_000


def distinct_bodies(responses: DataFrame) -> DataFrame:
    """``distinct_landings`` for rows that still have their bodies: only those of replayed landings are shuffled."""
    counted = responses.groupBy(F.col("response_id").alias("replayed")).agg(F.count("*").alias("copies"))
    replays = counted.where("copies > 1").select("replayed")
    if replays.count() <= MOST_REPLAYS_SENT:
        replays = F.broadcast(replays)
    is_replay = F.col("response_id").eqNullSafe(F.col("replayed"))
    once = responses.join(replays, is_replay, "left_anti")
    return once.unionByName(distinct_landings(responses.join(replays, is_replay, "left_semi")))
