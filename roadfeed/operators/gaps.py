"""Time from one incident start to the next within a sequence.

A window ordered by time over a whole country would sort that country in a
single task. Both operators here avoid it:

* ``successive_gaps`` orders rows within (sequence, hour) buckets and links
  each bucket to the first start of the next non-empty bucket through a
  small per-bucket table.
* ``monthly_gap_totals`` uses that gaps telescope: the gaps of a month's
  rows sum to (first start of the next month - first start of the month),
  or (last - first) for the sequence's last month, so only one row per
  month is ever ordered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (zone-less times)."""
    return (later - earlier).cast("interval second").cast("bigint")


# Rows without a time are spread over this many negative bucket numbers, so
# however many there are they never gather in one window partition.
UNTIMED_SPREAD = 1024


def successive_gaps(
    rows: DataFrame, sequence: list[str], time_col: str = "start_time", bucket_seconds: int = 3600
) -> DataFrame:
    """Add ``following_incident`` (the next time in the same sequence) and
    ``time_between_incidents`` (whole seconds to it).

    Null sequence keys form their own sequence. Rows with a null time get
    nulls and do not break the sequence.

    Rows are shuffled by (sequence, time bucket of ``bucket_seconds``); a
    lead within each bucket gives every row but the bucket's last its
    follower, and a small per-bucket table (first time of each bucket, then
    the first time of the next non-empty bucket) supplies the rest through a
    join on the same keys, so the rows are not shuffled again. Narrower
    buckets spread a busy sequence over more tasks at the price of a longer
    link table. Rows without a time are spread over negative bucket numbers
    and find no link. ``rows`` is read twice (rows and bucket heads); pass a
    stored or checkpointed frame when it is expensive to compute.
    """
    t = F.col(time_col)
    seq = F.struct(*[F.col(c) for c in sequence])
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast(rows.schema[time_col].dataType)
    hour_number = F.floor(seconds_between(epoch, t) / F.lit(bucket_seconds)).cast("bigint")
    spread = -(F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(UNTIMED_SPREAD)) + 1)
    keyed = rows.withColumn("_seq", seq).withColumn(
        "_bucket", F.when(t.isNotNull(), hour_number).otherwise(spread)
    )
    in_bucket = Window.partitionBy("_seq", "_bucket").orderBy(time_col)
    windowed = keyed.withColumn("_next_in_bucket", F.lead(time_col).over(in_bucket))

    heads = keyed.where(t.isNotNull()).groupBy("_seq", "_bucket").agg(F.min(time_col).alias("_bucket_first"))
    links = heads.select(
        "_seq", "_bucket",
        F.lead("_bucket_first").over(Window.partitionBy("_seq").orderBy("_bucket")).alias("_next_bucket_first"),
    )
    following = F.when(t.isNotNull(), F.coalesce(F.col("_next_in_bucket"), F.col("_next_bucket_first")))
    linked = windowed.join(links, ["_seq", "_bucket"], "left").select(
        *rows.columns, following.alias("following_incident")
    )
    return linked.withColumn("time_between_incidents", seconds_between(t, F.col("following_incident")))


def monthly_gap_totals(
    rows: DataFrame, sequence: list[str], time_col: str = "start_time"
) -> DataFrame:
    """Per sequence and calendar month of the time: ``incidents`` (rows with a
    time), ``gap_seconds`` (sum of the month's gaps) and ``gaps`` (how many of
    them are non-null). A gap belongs to its earlier row's month.
    """
    timed = rows.where(F.col(time_col).isNotNull())
    months = timed.groupBy(
        *sequence,
        F.year(time_col).cast("bigint").alias("occurence_year"),
        F.month(time_col).cast("bigint").alias("occurence_month"),
    ).agg(
        F.min(time_col).alias("_first"),
        F.max(time_col).alias("_last"),
        F.count(F.lit(1)).alias("incidents"),
    )
    order = Window.partitionBy(*sequence).orderBy("_first")
    nxt = F.lead("_first").over(order)
    months = months.withColumn("_next_first", nxt)
    gap_seconds = F.when(
        F.col("_next_first").isNotNull(), seconds_between(F.col("_first"), F.col("_next_first"))
    ).otherwise(seconds_between(F.col("_first"), F.col("_last")))
    gaps = F.when(F.col("_next_first").isNotNull(), F.col("incidents")).otherwise(
        F.col("incidents") - 1
    )
    return months.select(
        *sequence, "occurence_year", "occurence_month", "incidents",
        F.when(gaps > 0, gap_seconds).alias("gap_seconds"), gaps.alias("gaps"),
    )


def rounded_cents(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` in hundredths, rounded half away from zero,
    exactly, for non-negative integers."""
    scaled = numerator * 200 + denominator
    step = denominator * 2
    return ((scaled - F.pmod(scaled, step)) / step).cast("bigint")


def two_decimals_text(cents: Column) -> Column:
    """Hundredths as text with exactly two decimals, e.g. 9000 -> '90.00'."""
    return F.concat(
        ((cents - F.pmod(cents, F.lit(100))) / 100).cast("bigint").cast("string"),
        F.lit("."),
        F.lpad(F.pmod(cents, F.lit(100)).cast("string"), 2, "0"),
    )
