"""The country box file: one JSON entry ``["Name", [min_lon, min_lat,
max_lon, max_lat]]`` per two-letter code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scan_country_boxes(box_entries: DataFrame) -> DataFrame:
    """Typed rows (country, name, min_lon, min_lat, max_lon, max_lat).

    The JSON decoder resolves escapes such as ``\\u00e9``, so a name is the
    same text however the file spelled it.
    """
    parts = F.from_json(F.col("entry"), "array<string>")
    bounds = F.from_json(F.get(parts, 1), "array<double>")
    return box_entries.select(
        F.col("code").alias("country"),
        F.get(parts, 0).alias("name"),
        F.get(bounds, 0).alias("min_lon"),
        F.get(bounds, 1).alias("min_lat"),
        F.get(bounds, 2).alias("max_lon"),
        F.get(bounds, 3).alias("max_lat"),
    )


def read_box_file(spark, path: str) -> DataFrame:
    """A box file on disk, a single JSON object keyed by code, as box entries."""
    whole = spark.read.text(path, wholetext=True)
    entries = F.from_json(F.col("value"), "map<string,string>")
    return whole.select(F.explode(entries).alias("code", "entry"))
