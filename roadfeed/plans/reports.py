"""Reports over the incident fact table: daily cause matrices, summaries,
cause breakdown, peak hours, daily totals and time between incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadfeed.operators.gaps import (
    monthly_gap_totals,
    rounded_cents,
    successive_gaps,
    two_decimals_text,
)
from roadfeed.schemas import CAUSES


def daily_matrix(facts: DataFrame, level: str = "country", with_total: bool = True) -> DataFrame:
    """Incidents per (snapshot_date, level, start day) with one count column
    per cause, null rather than 0 when the day has none of that cause.

    The total counts every row, so incidents without a cause count in it but
    in no cause column. One conditional aggregation replaces a pivot followed
    by a join back to the totals: a single shuffle, combined map-side.
    """
    per_cause = [
        F.sum(F.when(F.col("incident_cause") == F.lit(c), F.lit(1))).cast("bigint").alias(c)
        for c in CAUSES
    ]
    out = (
        facts.where(F.col(level).isNotNull())
        .groupBy("snapshot_date", level, "occurence_date")
        .agg(F.count(F.lit(1)).alias("total_incidents"), *per_cause)
    )
    if with_total:
        return out.select("snapshot_date", "total_incidents", level, "occurence_date", *CAUSES)
    return out.select("snapshot_date", level, "occurence_date", *CAUSES)


def daily_summary(daily: DataFrame, level: str = "country") -> DataFrame:
    """Per (snapshot_date, level): sum, mean (two decimals, halves away from
    zero), maximum and minimum of the daily totals, and each cause's sum."""
    agg = daily.groupBy("snapshot_date", level).agg(
        F.sum("total_incidents").alias("total_incidents"),
        F.count(F.lit(1)).alias("_days"),
        F.max("total_incidents").alias("max_incidents_per_day"),
        F.min("total_incidents").alias("min_incidents_per_day"),
        *[F.sum(c).cast("bigint").alias(c) for c in CAUSES],
    )
    mean = (rounded_cents(F.col("total_incidents"), F.col("_days")) / F.lit(100.0)).alias(
        "avg_incidents_per_day"
    )
    return agg.select(
        "snapshot_date", level, F.col("total_incidents").cast("bigint").alias("total_incidents"),
        mean, F.col("max_incidents_per_day").cast("bigint").alias("max_incidents_per_day"),
        F.col("min_incidents_per_day").cast("bigint").alias("min_incidents_per_day"), *CAUSES,
    )


def cause_breakdown(daily: DataFrame, level: str = "country") -> DataFrame:
    """One row per non-null cause cell of the daily matrix."""
    long = daily.unpivot(
        ["snapshot_date", level, "occurence_date"], CAUSES, "cause", "incident_count"
    )
    return long.where(F.col("incident_count").isNotNull())


def peak_hours(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest start hours per (snapshot_date, country), ties kept:
    a dense rank of the hourly counts, highest first. Each ranked group holds
    at most 25 rows (24 hours and null)."""
    hourly = (
        facts.where(F.col("country").isNotNull())
        .groupBy("snapshot_date", "country", "occurence_hour")
        .agg(F.count(F.lit(1)).alias("total_incidents"))
    )
    rank = F.dense_rank().over(
        Window.partitionBy("snapshot_date", "country").orderBy(F.desc("total_incidents"))
    )
    return (
        hourly.withColumn("hour_rank", rank.cast("bigint"))
        .where(F.col("hour_rank") <= k)
        .select("snapshot_date", "country", "occurence_hour", "total_incidents", "hour_rank")
    )


def daily_totals(facts: DataFrame, min_year: int | None = 2025) -> DataFrame:
    """Located incidents per (snapshot_date, start day), over all countries.

    The year threshold is written on the start day itself, which a stored
    fact table is partitioned by, so the scan prunes whole partitions.
    """
    located = facts.where(F.col("country").isNotNull())
    if min_year is not None:
        located = located.where(F.col("occurence_date") >= F.make_date(F.lit(min_year), F.lit(1), F.lit(1)))
    return located.groupBy("snapshot_date", "occurence_date").agg(
        F.count(F.lit(1)).alias("total_incidents")
    )


def incident_gaps(facts: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each fact row with a city, the next start in its (snapshot_date,
    country) sequence and the whole seconds to it.

    The four needed columns are checkpointed first (a reliable checkpoint
    under ``spark.checkpoint.dir``), so the fact table's joins run once even
    though the gap operator reads its input twice.
    """
    rows = facts.where(F.col("city").isNotNull()).select(
        "snapshot_date", "country", "city", "start_time"
    ).checkpoint()
    return successive_gaps(rows, ["snapshot_date", "country"], bucket_seconds=bucket_seconds).select(
        "snapshot_date", "country", "city", "start_time", "following_incident",
        "time_between_incidents",
    )


def _monthly(facts: DataFrame) -> DataFrame:
    rows = facts.where(F.col("city").isNotNull()).select("snapshot_date", "country", "start_time")
    return monthly_gap_totals(rows, ["snapshot_date", "country"]).where(
        F.col("country").isNotNull()
    )


def mean_gap_by_month(facts: DataFrame) -> DataFrame:
    """Unrounded mean seconds between successive starts per country and
    month, over all years, with the gap and row counts behind it."""
    m = _monthly(facts)
    return m.select(
        "snapshot_date", "country", "occurence_year", "occurence_month",
        (F.col("gap_seconds") / F.col("gaps")).alias("mean_gap_seconds"),
        F.col("gaps").cast("bigint").alias("gaps"),
        F.col("incidents").cast("bigint").alias("incidents"),
    )


def time_between_incidents(facts: DataFrame, min_year: int = 2025) -> DataFrame:
    """Mean time between successive starts per country and month from
    ``min_year`` on, as text with two decimals and an ``s`` unit. The
    sequence spans every city, month and year of the country; the year
    threshold applies only to which months are reported."""
    m = _monthly(facts).where(F.col("occurence_year") >= min_year)
    text = F.when(
        F.col("gaps") > 0,
        F.concat(two_decimals_text(rounded_cents(F.col("gap_seconds"), F.col("gaps"))), F.lit(" s")),
    )
    return m.select(
        "snapshot_date", "country", "occurence_year", "occurence_month",
        F.make_date(F.col("occurence_year").cast("int"), F.col("occurence_month").cast("int"), F.lit(1)).alias("day"),
        text.alias("avg_time_between_incidents"),
    )
