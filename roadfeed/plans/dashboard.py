"""Ready totals for every combination of dashboard filters."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfeed.plans.models import incident_locations, stage_columns

FILTERS = ["month", "country", "incident_cause", "magnitude_of_delay"]


def _counts(chosen: tuple[str, ...]) -> Column:
    """For one set of filters, the combinations among the ``reports`` of an id: each once, and once per day."""
    absent = {"month": F.lit(None).cast("date")}

    def combination(report: Column) -> Column:
        values = [report[name] if name in chosen else absent.get(name, F.lit(None).cast("string")) for name in FILTERS]
        return F.struct(F.lit(",".join(chosen)).alias("filtered_by"), *[value.alias(name) for value, name in zip(values, FILTERS)])

    per_day = F.array_distinct(F.transform("reports", lambda r: F.struct(combination(r).alias("in"), r["day"].alias("day"))))
    once = F.array_distinct(F.transform("reports", combination))
    return F.concat(
        F.transform(once, lambda c: F.struct(c.alias("in"), F.lit(1).alias("incidents"), F.lit(0).alias("days"))),
        F.transform(per_day, lambda c: F.struct(c["in"].alias("in"), F.lit(0).alias("incidents"), F.lit(1).alias("days"))),
    )


def dashboard_totals(incidents_data: DataFrame, coordinates: DataFrame, zones: DataFrame) -> DataFrame:
    """Incidents and incident days for each combination of values of each set of filters.

    An id counts once per combination, so repeated reports and cells cached twice
    change nothing. The distinct reports of an id come together once, with their
    days numbered from 1. Most ids then have the same few lists, so the sets of
    filters are counted per list, and no task keeps ids for each of them.
    """
    keys = ["id", "snapshot_date"]
    month = F.trunc("start_time", "month").alias("month")
    staged = stage_columns(incidents_data).where("id IS NOT NULL").select(*keys, month, "incident_cause", "magnitude_of_delay").distinct()
    located = incident_locations(coordinates, zones).where("id IS NOT NULL").select(*keys, "country").distinct()
    reports = F.array_sort(F.collect_set(F.struct("snapshot_date", *FILTERS)))
    per_id = staged.join(located, keys).groupBy("id").agg(reports.alias("dated"))
    days = F.array_distinct("dated.snapshot_date")
    numbered = F.transform("dated", lambda r: F.struct(F.array_position("days", r["snapshot_date"]).alias("day"), *[r[name].alias(name) for name in FILTERS]))
    lists = per_id.withColumn("days", days).select(numbered.alias("reports")).groupBy("reports").agg(F.count("*").alias("ids"))
    sets = [chosen for n in range(len(FILTERS) + 1) for chosen in combinations(FILTERS, n)]
    counted = lists.select("ids", F.explode(F.concat(*map(_counts, sets))).alias("n")).select("ids", "n.in.*", "n.incidents", "n.days")
    return counted.groupBy("filtered_by", *FILTERS).agg(
        F.sum(F.col("ids") * F.col("incidents")).alias("incidents"), F.sum(F.col("ids") * F.col("days")).alias("incident_days")
    )
