"""Continuous refresh: ingest landings, extend the zone cache and rebuild
the daily country matrix, or all models, of every snapshot date a micro-batch touches."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.plans import models, reports
from roadfeed.plans.workflow import MODEL_NAMES, add_answers, models_from, zone_store
from roadfeed.plans.zones import cells_to_geocode
from roadfeed.schemas import COUNTRY_DAILY
from roadfeed.sources import lake
from roadfeed.streaming.landing import (
    FILES_PER_BATCH,
    LakeLayout,
    in_dates,
    ingest_landings,
    read_incidents_coordinates,
    read_incidents_data,
    read_outcomes,
)


def country_daily_path(layout: LakeLayout) -> str:
    return f"{layout.models}/country_daily"


def refresh_dates(
    spark: SparkSession, layout: LakeLayout, dates: list, replies: DataFrame, zone_seed: DataFrame | None
) -> None:
    """For freshly rebuilt snapshot dates: commit cache answers for their new
    cells, then rewrite their rows of the stored daily matrix. The matrix is
    partitioned by snapshot date so a rebuild replaces exactly those dates."""
    coordinates = read_incidents_coordinates(spark, layout).where(in_dates(dates))
    store = zone_store(spark, layout.zones, seed=zone_seed)
    add_answers(store, coordinates, replies)
    data = read_incidents_data(spark, layout).where(in_dates(dates))
    facts = models.incident_facts(data, coordinates, store.read())
    daily = reports.daily_matrix(facts, "country")
    (
        daily.hint("rebalance", "snapshot_date")
        .sortWithinPartitions("snapshot_date", "occurence_date", "country")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(country_daily_path(layout))
    )


def stream_daily_refresh(
    spark: SparkSession,
    landing_path: str,
    layout: LakeLayout,
    replies: DataFrame,
    zone_seed: DataFrame | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Run the refresh stream over everything landed so far; return the
    stored daily matrix of every date landed."""

    def after_rebuild(spark_: SparkSession, layout_: LakeLayout, dates: list) -> None:
        refresh_dates(spark_, layout_, dates, replies, zone_seed)

    ingest_landings(
        spark, landing_path, layout, after_rebuild=after_rebuild,
        max_files_per_trigger=max_files_per_trigger, query_name="stream_daily_refresh",
    )
    return lake.read_stored(spark, country_daily_path(layout), COUNTRY_DAILY)


def refresh_models(
    spark: SparkSession, layout: LakeLayout, dates: list, replies: DataFrame, zone_seed: DataFrame | None
) -> None:
    """For freshly rebuilt snapshot dates: commit cache answers for their new
    cells, then rewrite their rows in all stored models.

    Every model is kept by snapshot date and reads only rows of its own date. A
    date that no landing touched is rewritten only if the cache has just learnt
    one of its cells.
    """
    coordinates = read_incidents_coordinates(spark, layout)
    store = zone_store(spark, layout.zones, seed=zone_seed)
    unknown = cells_to_geocode(coordinates.where(in_dates(dates)), store.read()).select("lon", "lat")
    if add_answers(store, coordinates.where(in_dates(dates)), replies) is not None:
        learnt = unknown.join(store.read().select("lon", "lat"), ["lon", "lat"], "left_semi")
        waiting = coordinates.where(~in_dates(dates)).join(learnt, ["lon", "lat"], "left_semi").select("snapshot_date").distinct()
        dates = [*dates, *(row["snapshot_date"] for row in waiting.collect())]

    def keep(rows: DataFrame, name: str, partition_by: str | None, sort_by: list[str] | None) -> DataFrame:
        lake.replace_dates(rows, f"{layout.models}/{name}", dates)
        return lake.read_stored(spark, f"{layout.models}/{name}", rows.schema).where(in_dates(dates))

    models_from(read_incidents_data(spark, layout).where(in_dates(dates)), coordinates.where(in_dates(dates)), store.read(), keep)


def model_sizes(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    """Per landed snapshot date and model: its rows and how many values in them aren't null."""
    sizes = []
    for name in MODEL_NAMES:
        rows = spark.read.parquet(f"{layout.models}/{name}")
        filled = reduce(add, [F.col(column).isNotNull().cast("bigint") for column in rows.columns])
        sizes.append(rows.groupBy("snapshot_date").agg(F.count("*").alias("rows"), F.sum(filled).alias("filled")).withColumn("table_name", F.lit(name)))
    dates = read_outcomes(spark, layout).select("snapshot_date", F.explode(F.array(*map(F.lit, MODEL_NAMES))).alias("table_name"))
    found = reduce(DataFrame.unionByName, sizes)
    return dates.join(found, ["snapshot_date", "table_name"], "left").select(
        "snapshot_date", "table_name", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("filled", F.lit(0)).alias("filled")
    )


def stream_all_models(
    spark: SparkSession,
    landing_path: str,
    layout: LakeLayout,
    replies: DataFrame,
    zone_seed: DataFrame | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Run the stream over everything landed so far, keeping all nine models
    of ``layout.models`` up to date; return their sizes per snapshot date."""

    def after_rebuild(spark_: SparkSession, layout_: LakeLayout, dates: list) -> None:
        refresh_models(spark_, layout_, dates, replies, zone_seed)

    ingest_landings(
        spark, landing_path, layout, after_rebuild=after_rebuild,
        max_files_per_trigger=max_files_per_trigger, query_name="stream_all_models",
    )
    return model_sizes(spark, layout)
