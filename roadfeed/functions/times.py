"""Feed time text and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only time form the incident API documents: UTC, whole seconds.
FEED_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def is_feed_time(text: Column) -> Column:
    """True when ``text`` is exactly ``yyyy-MM-ddTHH:mm:ssZ`` naming a real
    calendar instant; false for any other non-null text; null for null."""
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(
        parse_feed_time(text).isNotNull()
    )


def parse_feed_time(text: Column) -> Column:
    """Feed time text to a zone-less timestamp.

    Text not of the exact form, or naming no real date and time (day 30 of
    February, hour 24, second 60), gives null instead of failing the job.
    """
    as_local = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8))
    return F.when(
        text.rlike(FEED_TIME_PATTERN), as_local.try_cast("timestamp_ntz")
    )


def calendar_parts(start_time: Column) -> dict[str, Column]:
    """Date, year, month and hour of a zone-less start time."""
    return {
        "occurence_date": start_time.cast("date"),
        "occurence_year": F.year(start_time).cast("bigint"),
        "occurence_month": F.month(start_time).cast("bigint"),
        "occurence_hour": F.hour(start_time).cast("bigint"),
    }
