"""The hand-pruned tile list the incident fetcher reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfeed.sources.responses import server_used

# Plain decimal numbers: no NaN, no infinity, no type suffix.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
BOUNDS = ["min_lon", "min_lat", "max_lon", "max_lat"]


def plain_number(x: Column) -> Column:
    """A double as its shortest decimal text without an exponent: 0.0001
    rather than 1.0E-4, 10000000.0 rather than 1.0E7."""
    text = x.cast("string")
    plain = F.when(F.abs(x) < 1, F.format_number(x.cast("decimal(38,37)"), 37)).otherwise(F.format_number(x.cast("decimal(38,18)"), 18))
    digits = F.regexp_replace(F.regexp_replace(plain, ",|0+$", ""), r"\.$", ".0")
    return F.when(text.contains("E"), digits).otherwise(text)


def scan_tile_list(tiles: DataFrame) -> DataFrame:
    """Typed bounds, the endpoint each tile goes through and the bbox text of
    its request.

    ``bbox`` is four numbers separated by commas, spaces allowed around them.
    Anything else leaves the bounds null and keeps the row.
    """
    parts = F.split(F.trim(F.col("bbox")), r"\s*,\s*")
    numbers = F.transform(parts, lambda p: F.when(p.rlike(NUMBER_PATTERN), p.try_cast("double")))
    good = (F.size(numbers) == 4) & F.forall(numbers, lambda x: x.isNotNull())
    bounds = [F.when(good, F.get(numbers, i)).alias(name) for i, name in enumerate(BOUNDS)]
    typed = tiles.select("tile_id", "country", *bounds, "server", "bbox")
    request_bbox = F.when(good, F.concat_ws(",", *[plain_number(F.col(b)) for b in BOUNDS]))
    return typed.select(
        "tile_id", "country", *BOUNDS, "server",
        server_used(F.col("server")).alias("server_used"),
        request_bbox.alias("request_bbox"),
    )


def read_tile_file(spark, path: str) -> DataFrame:
    """A tile list kept as a JSON array of ``{"tile_id", "country", "bbox",
    "server"}`` objects, one file or a folder of them, as tile_list rows."""
    from roadfeed.schemas import TILE_LIST

    return spark.read.schema(TILE_LIST).option("multiLine", True).json(path)

