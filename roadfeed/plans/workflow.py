"""The daily transform and load, and the whole daily flow.

``build_incident_models`` stores the nine models as tables, each later model
reading the stored ones; ``load_latest_snapshot`` replaces the warehouse's
source tables with the newest snapshot; ``refresh_zone_cache`` adds a cache
version; ``daily_run`` composes fetching, landing, ingesting, geocoding,
loading and rebuilding.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.plans import fetch, models, reports, zones
from roadfeed.schemas import INCIDENTS_COORDINATES, INCIDENTS_DATA, TILE_RESPONSES, ZONES
from roadfeed.sources import lake
from roadfeed.sources.catalog import publish
from roadfeed.sources.tile_list import scan_tile_list

# Cache versions a reader has to open at most; one more and they are folded into one.
VERSIONS_BEFORE_COMPACTION = 30

FACT_SORT = ["incident_cause", "magnitude_of_delay", "country", "city"]

MODEL_NAMES = [
    "staged_incidents", "incident_locations", "incident_facts", "country_daily",
    "country_summary", "cause_breakdown", "peak_hours", "daily_totals", "time_between_incidents",
]
PUBLISHED_TABLES = ["incidents_data", "incidents_coordinates", "zones", *MODEL_NAMES]


def _store(spark: SparkSession, df: DataFrame, path: str, partition_by: str | None = None,
           sort_by: list[str] | None = None) -> DataFrame:
    schema = df.schema
    if partition_by is None:
        lake.write_table(df, path)
    else:
        lake.write_clustered(df, path, partition_by, sort_by or [])
    return lake.read_stored(spark, path, schema)


def models_from(
    incidents_data: DataFrame, coordinates: DataFrame, zone_table: DataFrame, keep: Callable[..., DataFrame]
) -> dict[str, DataFrame]:
    """All models in order. ``keep(rows, name, partition_by, sort_by)`` stores
    one and returns it read back, which is what the later ones read."""
    out: dict[str, DataFrame] = {}

    def add(name: str, rows: DataFrame, partition_by: str | None = None, sort_by: list[str] | None = None) -> DataFrame:
        out[name] = keep(rows, name, partition_by, sort_by)
        return out[name]

    staged = add("staged_incidents", models.staged_incidents(incidents_data))
    located = add("incident_locations", models.incident_locations(coordinates, zone_table))
    facts = add("incident_facts", models.facts_of(staged, located), "occurence_date", FACT_SORT)
    daily = add("country_daily", reports.daily_matrix(facts, "country"), "occurence_date", ["country"])
    add("country_summary", reports.daily_summary(daily))
    add("cause_breakdown", reports.cause_breakdown(daily))
    add("peak_hours", reports.peak_hours(facts))
    add("daily_totals", reports.daily_totals(facts))
    add("time_between_incidents", reports.time_between_incidents(facts))
    return out


def build_incident_models(
    spark: SparkSession,
    incidents_data: DataFrame,
    coordinates: DataFrame,
    zone_table: DataFrame,
    root: str,
) -> dict[str, DataFrame]:
    """Store every model as a table below ``root`` and return them, read
    back. Each table is replaced whole. The fact table is partitioned by
    start day and sorted by cause, delay class, country and city; the daily
    matrix by start day and country. Reports read the stored tables."""
    keep = lambda rows, name, partition_by, sort_by: _store(spark, rows, f"{root}/{name}", partition_by, sort_by)
    return models_from(incidents_data, coordinates, zone_table, keep)


def publish_named_tables(
    incidents_data: DataFrame, coordinates: DataFrame, zone_table: DataFrame, database: str, folder: str
) -> dict[str, DataFrame]:
    """Load and transform in one go, as tables of ``database`` that later
    sessions read by name: the newest snapshot's incidents and coordinates,
    the zone cache, and the nine models built from these three. Each table is
    replaced whole; its files go to ``folder``, which must be new."""
    keep = lambda rows, name, partition_by=None, sort_by=None: publish(rows, database, name, folder, partition_by, sort_by)
    latest = F.lit(latest_snapshot_date(incidents_data))
    data = keep(incidents_data.where(F.col("snapshot_date") == latest), "incidents_data")
    cells = keep(coordinates.where(F.col("snapshot_date") == latest), "incidents_coordinates")
    zone_rows = keep(zone_table, "zones")
    sources = {"incidents_data": data, "incidents_coordinates": cells, "zones": zone_rows}
    return sources | models_from(data, cells, zone_rows, keep)


def latest_snapshot_date(incidents_data: DataFrame):
    """The newest snapshot date: a single value."""
    return incidents_data.agg(F.max("snapshot_date").alias("d")).first()["d"]


def load_latest_snapshot(
    spark: SparkSession,
    incidents_data: DataFrame,
    coordinates: DataFrame,
    zone_table: DataFrame,
    warehouse: str,
) -> dict[str, DataFrame]:
    """Replace the warehouse's three source tables: incidents and coordinates
    of the newest snapshot date, and the zone cache as it is. Nothing of an
    earlier load remains. Returns the loaded tables, read back."""
    latest = latest_snapshot_date(incidents_data)
    loaded = {
        "incidents": incidents_data.where(F.col("snapshot_date") == F.lit(latest)),
        "coordinates": coordinates.where(F.col("snapshot_date") == F.lit(latest)),
        "zones": zone_table,
    }
    out = {}
    for name, df in loaded.items():
        lake.write_table(df, f"{warehouse}/{name}")
        out[name] = lake.read_stored(spark, f"{warehouse}/{name}", df.schema)
    return out


def zone_store(spark: SparkSession, root: str, seed: DataFrame | None = None) -> lake.VersionedTable:
    """The versioned zone cache at ``root``, started from ``seed`` when it
    has no version yet."""
    store = lake.VersionedTable(spark, root, ZONES)
    if seed is not None and not store.committed_versions():
        store.append_version(seed)
    return store


def add_answers(store: lake.VersionedTable, coordinates: DataFrame, replies: DataFrame) -> int | None:
    """Commit one cache version holding answers for the cells of
    ``coordinates`` the cache lacks; None when there is nothing to add."""
    current = store.read()
    new_rows = zones.new_zone_rows(coordinates, current, replies).cache()
    try:
        if new_rows.isEmpty():
            return None
        columns = zones.columns_of_keys(new_rows, current.columns)
        version = store.append_version(zones.address_columns(new_rows, columns))
    finally:
        new_rows.unpersist()
    if len(store.committed_versions()) > VERSIONS_BEFORE_COMPACTION:
        return store.compact()
    return version


def refresh_zone_cache(
    spark: SparkSession, coordinates: DataFrame, zone_table: DataFrame, replies: DataFrame, root: str
) -> DataFrame:
    """The next cache version: every cached row unchanged plus one row per
    newly answered cell."""
    store = zone_store(spark, root, seed=zone_table)
    add_answers(store, coordinates, replies)
    return store.read()


def daily_run(
    spark: SparkSession,
    tile_list: DataFrame,
    incident_transport: fetch.Transport,
    geocoder_transport: fetch.Transport,
    lake_root: str,
    snapshot_date: dt.date,
    zone_seed: DataFrame | None = None,
    sleep: Callable[[float], None] = time.sleep,
    prepare_tiles: Callable[[DataFrame], DataFrame] | None = None,
    prepare_cells: Callable[[DataFrame], DataFrame] | None = None,
    database: str | None = None,
) -> dict[str, DataFrame]:
    """The whole daily flow for one snapshot date.

    ``prepare_tiles`` and ``prepare_cells`` may add columns to the request
    rows before they are sent (the transport receives each row with its
    request), for instance per-tile credentials or recorded answers.

    Running a date again keeps the incidents of each tile's last good answer: a
    tile that fails this time loses nothing, one that answers is replaced.

    1. fetch every listed tile and land the results;
    2. turn each tile's newest answer into the day's incident and coordinate snapshots;
    3. geocode the cells the cache lacks and commit a cache version;
    4. load the newest snapshot into the warehouse tables;
    5. rebuild every model from the loaded tables.

    With ``database``, steps 4 and 5 publish named tables there instead of folders.
    """
    from roadfeed.plans.reruns import rerun_snapshot_days
    from roadfeed.streaming.landing import (
        LakeLayout,
        store_batch,
        store_outcomes,
        stored_batches,
    )

    layout = LakeLayout(lake_root)
    tiles = scan_tile_list(tile_list)
    if prepare_tiles is not None:
        tiles = prepare_tiles(tiles)
    landed = fetch.fetch_tiles(tiles, incident_transport, snapshot_date, sleep=sleep)
    # Streams number their batches from 0; each daily run takes a negative number of its own.
    store_batch(landed, layout.landing, -time.time_ns())
    todays_landings = stored_batches(spark, layout.landing, TILE_RESPONSES).where(F.col("snapshot_date") == F.lit(snapshot_date)).drop("batch_id")
    store_outcomes(todays_landings, layout.outcomes)
    rerun_snapshot_days(todays_landings, layout.root)

    # Missing as long as no tile has ever answered.
    data = lake.read_snapshots(spark, layout.incidents_data, INCIDENTS_DATA, missing_ok=True)
    coordinates = lake.read_snapshots(spark, layout.incidents_coordinates, INCIDENTS_COORDINATES, missing_ok=True)
    store = zone_store(spark, layout.zones, seed=zone_seed)
    todays = coordinates.where(F.col("snapshot_date") == F.lit(snapshot_date))
    wanted = zones.cells_to_geocode(todays, store.read())
    if prepare_cells is not None:
        wanted = prepare_cells(wanted)
    replies = fetch.geocode_cells(wanted, geocoder_transport, sleep=sleep)
    replies.write.mode("overwrite").parquet(f"{lake_root}/geocoder_replies/{snapshot_date.isoformat()}")
    recorded = spark.read.schema(fetch.REPLY_SCHEMA).parquet(f"{lake_root}/geocoder_replies/*")
    add_answers(store, todays, recorded)

    if database is not None:
        folder = f"{lake_root}/published/{uuid.uuid4().hex}"
        return publish_named_tables(data, coordinates, store.read(), database, folder)
    loaded = load_latest_snapshot(
        spark, data, coordinates, store.read(), f"{lake_root}/warehouse"
    )
    return build_incident_models(
        spark, loaded["incidents"], loaded["coordinates"], loaded["zones"], f"{lake_root}/models"
    )
