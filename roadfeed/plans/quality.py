"""The ten declared column checks on the staged and located tables.

Every check is a warning: it reports offending rows or counts and never
stops a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfeed.functions.times import is_feed_time
from roadfeed.schemas import ACCEPTED_DELAY_CATEGORIES, ACCEPTED_ICON_CATEGORIES

NOT_NULL_RULES = [
    ("incident_locations", "id"),
    ("incident_locations", "lon"),
    ("incident_locations", "lat"),
    ("staged_incidents", "id"),
    ("staged_incidents", "icon_category"),
    ("staged_incidents", "delay_category"),
]
UNIQUE_RULES = [("staged_incidents", "id"), ("incident_locations", "id")]
ACCEPTED_RULES = [
    ("staged_incidents", "icon_category", ACCEPTED_ICON_CATEGORIES),
    ("staged_incidents", "delay_category", ACCEPTED_DELAY_CATEGORIES),
]

FEED_TIME_FIELDS = ["startTime", "endTime", "lastReportTime"]


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (rule, offending row): table, column, snapshot date, id."""
    parts = []
    for name in dict.fromkeys(t for t, _ in NOT_NULL_RULES):
        broken = [F.when(F.col(c).isNull(), F.lit(c)) for t, c in NOT_NULL_RULES if t == name]
        parts.append(
            tables[name].select(
                F.lit(name).alias("table_name"), F.explode(F.array_compact(F.array(*broken))).alias("column_name"),
                "snapshot_date", "id",
            )
        )
    return parts[0].unionByName(parts[1])


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null ids on more than one row of a table within a snapshot date."""
    parts = [
        tables[t].where(F.col(c).isNotNull())
        .groupBy("snapshot_date", F.col(c).alias("id"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit(t).alias("table_name"), "snapshot_date", "id", "n")
        for t, c in UNIQUE_RULES
    ]
    return parts[0].unionByName(parts[1])


def check_accepted_values(staged: DataFrame) -> DataFrame:
    """Category codes outside their accepted lists, with their row counts."""
    parts = [
        staged.where(F.col(c).isNotNull() & ~F.col(c).isin(values))
        .groupBy("snapshot_date", F.col(c).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("snapshot_date", F.lit(c).alias("column_name"), "value", "n")
        for _, c, values in ACCEPTED_RULES
    ]
    return parts[0].unionByName(parts[1])


def _per_date(df: DataFrame, not_null: list[str], accepted: list[tuple[str, list]], unique: str) -> DataFrame:
    """One pass over ``df``: per snapshot date, the null count of each
    ``not_null`` column, the number of ``unique`` values on more than one
    row, and the number of distinct values outside each accepted list.

    Grouping sets compute (date), (date, unique) and (date, column) counts
    from a single scan; a second, small aggregation turns them into one row
    per date. Every step is combinable, so a hot date or id is reduced
    map-side.
    """
    keyed = [unique] + [c for c, _ in accepted]
    sets = [["snapshot_date"], ["snapshot_date", unique]] + [["snapshot_date", c] for c, _ in accepted]
    counted = df.groupingSets(sets, "snapshot_date", *keyed).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in not_null],
        F.grouping_id().alias("_set"),
    )

    def set_of(column: str | None) -> int:
        # grouping_id has a 1 bit for every key column left out of the set,
        # the date (always grouped) being the highest bit.
        return int("".join("0" if c == column else "1" for c in keyed), 2)

    aggs = [F.max(F.when(F.col("_set") == set_of(None), F.col(f"_null_{c}"))).alias(f"nn_{c}") for c in not_null]
    aggs.append(
        F.count_if((F.col("_set") == set_of(unique)) & F.col(unique).isNotNull() & (F.col("_n") > 1)).alias("uq")
    )
    for c, values in accepted:
        outside = (F.col("_set") == set_of(c)) & F.col(c).isNotNull() & ~F.col(c).isin(values)
        aggs.append(F.count_if(outside).alias(f"av_{c}"))
    return counted.groupBy("snapshot_date").agg(*aggs)


def quality_report(staged: DataFrame, located: DataFrame) -> DataFrame:
    """Ten rows per snapshot date: rule, severity and failure count.

    Each table is read once (see ``_per_date``); the two per-date results,
    one row per date, are joined on the date and turned into rule rows. A
    date with no failures keeps its ten rows.
    """
    staged_nn = [c for t, c in NOT_NULL_RULES if t == "staged_incidents"]
    located_nn = [c for t, c in NOT_NULL_RULES if t == "incident_locations"]
    accepted = [(c, v) for _, c, v in ACCEPTED_RULES]
    s = _per_date(staged, staged_nn, accepted, "id").withColumnRenamed("uq", "uq_staged")
    loc = _per_date(located, located_nn, [], "id").select(
        "snapshot_date", F.col("uq").alias("uq_located"), *[F.col(f"nn_{c}").alias(f"loc_nn_{c}") for c in located_nn]
    )
    per_date = s.join(loc, "snapshot_date", "full")
    rules = []
    for t, c in NOT_NULL_RULES:
        col = f"nn_{c}" if t == "staged_incidents" else f"loc_nn_{c}"
        rules.append((t, c, "not_null", col))
    rules.append(("staged_incidents", "id", "unique", "uq_staged"))
    rules.append(("incident_locations", "id", "unique", "uq_located"))
    for t, c, _ in ACCEPTED_RULES:
        rules.append((t, c, "accepted_values", f"av_{c}"))
    rows = F.array(*[
        F.struct(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(k).alias("check"),
            F.lit("warn").alias("severity"),
            F.coalesce(F.col(col), F.lit(0)).cast("bigint").alias("failures"),
        )
        for t, c, k, col in rules
    ])
    return per_date.select("snapshot_date", F.inline(rows))


def invalid_times(incidents_data: DataFrame) -> DataFrame:
    """One row per (row, time field) whose text is present but is not a valid
    ``yyyy-MM-ddTHH:mm:ssZ`` instant."""
    entries = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("bad_text"), is_feed_time(F.col(f)).alias("ok"))
        for f in FEED_TIME_FIELDS
    ])
    return (
        incidents_data.select("snapshot_date", "id", F.inline(entries))
        .where(F.col("bad_text").isNotNull() & ~F.col("ok"))
        .drop("ok")
    )


def rows_with_valid_times(incidents_data: DataFrame) -> DataFrame:
    """Rows with no present-but-invalid time text."""
    cond = None
    for f in FEED_TIME_FIELDS:
        c = F.col(f).isNull() | is_feed_time(F.col(f))
        cond = c if cond is None else cond & c
    return incidents_data.where(cond)
