"""Staged incidents, incident locations and the incident fact table.

Every snapshot date is its own run of the daily transform: rows meet only
rows of the same ``snapshot_date``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfeed.functions.labels import label_cause, label_delay
from roadfeed.functions.times import calendar_parts, parse_feed_time
from roadfeed.operators.joins import left_join_on_keys
from roadfeed.schemas import ADDRESS_FIELDS, CAUSE_LABELS

STAGED_COLUMNS = [
    "snapshot_date", "id", "start_time", "end_time", "last_report_time", "length",
    "delay", "probability_of_occurence", "icon_category", "incident_cause",
    "delay_category", "magnitude_of_delay", "number_of_reports", "code", "description",
]

LOCATION_COLUMNS = ["snapshot_date", "id", "lon", "lat"] + ADDRESS_FIELDS

FACT_COLUMNS = [
    "snapshot_date", "start_time", "end_time", "occurence_date", "occurence_year",
    "occurence_month", "occurence_hour", "length", "delay", "incident_cause",
    "magnitude_of_delay", "probability_of_occurence", "city", "country",
]

ANALYSIS_COLUMNS = [
    "snapshot_date", "start_time", "end_time", "occurence_date", "occurence_year",
    "occurence_month", "occurence_hour", "probability_of_occurence", "length", "delay",
    "incident_cause", "magnitude_of_delay", "city", "country",
]


def stage_columns(
    incidents_data: DataFrame, cause_labels: Mapping[int, str] = CAUSE_LABELS
) -> DataFrame:
    """The per-row part of staging: parsed times, snake-case names, cause and
    delay labels. Street names, road numbers and the TMC record are dropped."""
    return incidents_data.select(
        "snapshot_date",
        "id",
        parse_feed_time(F.col("startTime")).alias("start_time"),
        parse_feed_time(F.col("endTime")).alias("end_time"),
        parse_feed_time(F.col("lastReportTime")).alias("last_report_time"),
        "length",
        "delay",
        F.col("probabilityOfOccurrence").alias("probability_of_occurence"),
        F.col("iconCategory").alias("icon_category"),
        label_cause(F.col("iconCategory"), cause_labels).alias("incident_cause"),
        F.col("magnitudeOfDelay").alias("delay_category"),
        label_delay(F.col("magnitudeOfDelay")).alias("magnitude_of_delay"),
        F.col("numberOfReports").alias("number_of_reports"),
    )


def first_event_per_incident(incidents_data: DataFrame) -> DataFrame:
    """One event per (snapshot_date, id): across all rows of the id that day,
    the element with the lowest list position, then code, then description
    (missing values last).

    Every non-empty list has an element at position 0, so the choice is the
    least (code, description) among the rows' first elements; no list is
    walked. The per-key minimum is a combinable aggregate, so a hot id is
    reduced map-side before the shuffle.
    """
    head = F.get(F.col("events"), 0)
    per_row = incidents_data.where(
        F.col("id").isNotNull() & (F.size("events") > 0)
    ).select(
        "snapshot_date", "id",
        F.struct(
            head["code"].isNull().alias("no_code"),
            head["code"].alias("code"),
            head["description"].isNull().alias("no_description"),
            head["description"].alias("description"),
        ).alias("first"),
    )
    return per_row.groupBy("snapshot_date", "id").agg(F.min("first").alias("first")).select(
        "snapshot_date", "id", F.col("first.code").alias("code"),
        F.col("first.description").alias("description"),
    )


def staged_incidents(
    incidents_data: DataFrame, cause_labels: Mapping[int, str] = CAUSE_LABELS
) -> DataFrame:
    """Staged incidents: one row per input row, repeats kept, with the first
    event of the incident id attached (null when it has none or the id is
    null)."""
    staged = stage_columns(incidents_data, cause_labels)
    events = first_event_per_incident(incidents_data)
    return left_join_on_keys(staged, events, ["snapshot_date", "id"], ["code", "description"]).select(
        *STAGED_COLUMNS
    )


def incident_locations(coordinates: DataFrame, zones: DataFrame) -> DataFrame:
    """Each coordinates row with the cached address of its cell.

    A left equi-join on the exact (lon, lat) pair: a cell cached twice doubles
    its rows, an uncached or empty cell keeps one row with a null address.
    The planner broadcasts the cache only when its measured size allows;
    rows without a cell skip the join altogether.
    """
    rows = coordinates.select("snapshot_date", "id", "lon", "lat")
    return left_join_on_keys(rows, zones, ["lon", "lat"], ADDRESS_FIELDS).select(*LOCATION_COLUMNS)


def with_calendar(df: DataFrame) -> DataFrame:
    parts = calendar_parts(F.col("start_time"))
    return df.select("*", *[col.alias(name) for name, col in parts.items()])


def facts_of(staged: DataFrame, located: DataFrame) -> DataFrame:
    """Staged incidents joined to their locations on id within the snapshot
    date, plus calendar parts of the start time."""
    s = staged.alias("s")
    loc = located.select("snapshot_date", "id", "city", "country").alias("l")
    joined = s.join(
        loc, (F.col("s.snapshot_date") == F.col("l.snapshot_date")) & (F.col("s.id") == F.col("l.id")), "inner"
    ).select(
        F.col("s.snapshot_date").alias("snapshot_date"), "s.start_time", "s.end_time", "s.length",
        "s.delay", "s.incident_cause", "s.magnitude_of_delay", "s.probability_of_occurence",
        "l.city", "l.country",
    )
    return with_calendar(joined).select(*FACT_COLUMNS)


def incident_facts(
    incidents_data: DataFrame,
    coordinates: DataFrame,
    zones: DataFrame,
    cause_labels: Mapping[int, str] = CAUSE_LABELS,
) -> DataFrame:
    """The fact table, straight from the source tables.

    An id with a rows on one side and b on the other gives a*b rows, so the
    reports keep their established counts; ``incident_facts_deduped`` counts
    each id once.
    Unlocated incidents stay, with null city and country.
    """
    return facts_of(stage_columns(incidents_data, cause_labels), incident_locations(coordinates, zones))


def analysis_table(facts: DataFrame) -> DataFrame:
    """The fact table with probability of occurrence moved before length."""
    return facts.select(*ANALYSIS_COLUMNS)


def incident_facts_deduped(
    incidents_data: DataFrame, coordinates: DataFrame, zones: DataFrame
) -> DataFrame:
    """Facts with each incident id once per snapshot date.

    Both sides keep one row per (snapshot_date, id) before the join. The kept
    row is the least by value, which makes reruns return the same rows.
    """
    staged = (
        stage_columns(incidents_data)
        .where(F.col("id").isNotNull())
        .groupBy("snapshot_date", "id")
        .agg(F.min(F.struct("start_time", "incident_cause")).alias("s"))
    )
    located = (
        incident_locations(coordinates, zones)
        .where(F.col("id").isNotNull())
        .groupBy("snapshot_date", "id")
        .agg(F.min(F.struct("city", "country")).alias("l"))
    )
    return staged.join(located, ["snapshot_date", "id"], "inner").select(
        "snapshot_date", "id", "s.start_time", "s.incident_cause", "l.city", "l.country"
    )
