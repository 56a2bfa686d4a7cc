"""The zone cache: geocoder answers per 0.01 degree cell.

Cells are geocoded once; later runs only ask for cells the cache lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfeed.functions.json_text import with_json
from roadfeed.schemas import ADDRESS_FIELDS
from roadfeed.sources.responses import server_used

_REPLY_FIELDS = "address map<string,string>, lat string, lon string"

# The address keys the located reply view shows, in column order.
REPLY_ADDRESS_FIELDS = [
    "country_code", "country", "state", "county", "city", "town", "village", "postcode",
]


def cell_servers(coordinates: DataFrame) -> DataFrame:
    """Distinct non-null cells with the smallest server seen with each and
    the number of rows naming them."""
    return (
        coordinates.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .groupBy("lon", "lat")
        .agg(F.min("server").alias("server"), F.count(F.lit(1)).alias("rows"))
    )


def _cached_cells(zones: DataFrame) -> DataFrame:
    return zones.select("lon", "lat").distinct()


def cells_to_geocode(coordinates: DataFrame, zones: DataFrame) -> DataFrame:
    """Uncached cells, one request each, with the endpoint it goes through."""
    cells = cell_servers(coordinates).join(_cached_cells(zones), ["lon", "lat"], "left_anti")
    return cells.select(
        "lon", "lat", "server", server_used(F.col("server")).alias("endpoint"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def unknown_cells_by_axis(coordinates: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct (server, lon, lat) cells whose lon matches no cached lon and
    whose lat matches no cached lat: the per-axis cache test, which misses
    new cells that share either value with a cached one."""
    cells = (
        coordinates.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .select("server", "lon", "lat").distinct()
    )
    return cells.join(zones.select("lon").distinct(), "lon", "left_anti").join(
        zones.select("lat").distinct(), "lat", "left_anti"
    ).select("server", "lon", "lat")


def resolve_replies(replies: DataFrame) -> DataFrame:
    """One row per requested cell: its outcome and, when located, the chosen
    reply (the latest successful one, ties to the smaller server).

    A single combinable aggregation: the choice is the minimum of
    (-reply time, server, body) over successful replies, so only the chosen
    body is decoded afterwards.
    """
    r = with_json(replies, "body", _REPLY_FIELDS, "_parsed").withColumn(
        "located", (F.col("status") == 200) & F.col("_parsed.valid")
    )
    chosen = F.min(
        F.when(
            F.col("located"),
            F.struct(
                (-F.unix_micros(F.col("replied_at"))).alias("newest"),
                F.col("server").alias("server"),
                F.col("body").alias("body"),
            ),
        )
    )
    per_cell = r.groupBy("lon", "lat").agg(
        chosen.alias("chosen"),
        F.max(F.col("status") == 429).alias("any_429"),
        F.min("server").alias("min_server"),
    )
    outcome = (
        F.when(F.col("chosen").isNotNull(), F.lit("located"))
        .when(F.col("any_429"), F.lit("rate_limited"))
        .otherwise(F.lit("failed"))
    )
    reply = F.from_json(F.col("chosen.body"), _REPLY_FIELDS)
    return per_cell.select(
        "lon", "lat", outcome.alias("outcome"),
        server_used(F.coalesce(F.col("chosen.server"), F.col("min_server"))).alias("endpoint"),
        reply.alias("reply"),
    )


def reverse_geocode_cells(replies: DataFrame) -> DataFrame:
    """Each requested cell resolved from its recorded replies into flat
    address columns, keeping the requested lon and lat."""
    resolved = resolve_replies(replies)
    return resolved.select(
        "lon", "lat", "outcome", "endpoint",
        F.col("reply.lon").try_cast("double").alias("reply_lon"),
        F.col("reply.lat").try_cast("double").alias("reply_lat"),
        *[F.try_element_at(F.col("reply.address"), F.lit(k)).alias(k) for k in REPLY_ADDRESS_FIELDS],
    )


def address_columns(located: DataFrame, columns: dict[str, list[str]]) -> DataFrame:
    """``(lon, lat, address map)`` to one nullable text column per entry of
    ``columns``: the first of its address keys that has a value."""
    return located.select(
        "lon", "lat",
        *[
            F.coalesce(*[F.try_element_at(F.col("address"), F.lit(k)) for k in keys]).alias(name)
            for name, keys in columns.items()
        ],
    )


def new_zone_rows(coordinates: DataFrame, zones: DataFrame, replies: DataFrame) -> DataFrame:
    """Located answers for cells no cache row holds: ``(lon, lat, address)``.

    Each cell is asked for once whichever servers saw it; cells without a
    successful reply are left out so a later run asks again.
    """
    new_cells = cell_servers(coordinates).join(_cached_cells(zones), ["lon", "lat"], "left_anti")
    answers = resolve_replies(replies.join(new_cells, ["lon", "lat"], "left_semi"))
    return answers.where(F.col("outcome") == "located").select(
        "lon", "lat", F.col("reply.address").alias("address")
    )


def columns_of_keys(rows: DataFrame, cache_columns: list[str]) -> dict[str, list[str]]:
    """The address keys that fill each column of the cache, which gains a
    column for every key it lacks.

    Column names are told apart without regard to case, so keys that differ in
    case alone share a column; the key spelt like the column comes first. Keys
    named like the cell's own lon and lat are left out. This reads only the
    distinct key names, a short list however many answers there are.
    """
    cell = ("lon", "lat")
    columns = {name: [name] for name in cache_columns if name not in cell}
    names = {name.lower(): name for name in columns}
    found = rows.select(F.explode(F.map_keys("address")).alias("k")).distinct()
    for key in sorted(r["k"] for r in found.collect()):
        if key.lower() not in cell:
            keys = columns.setdefault(names.setdefault(key.lower(), key), [])
            if key not in keys:
                keys.append(key)
    return columns


def zone_cache_conflicts(zones: DataFrame) -> DataFrame:
    """Cells cached more than once and how many distinct addresses they hold
    (null equal to null)."""
    per_variant = zones.groupBy("lon", "lat", *ADDRESS_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_variant.groupBy("lon", "lat")
        .agg(F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("copies") > 1)
    )


def cache_coverage(coordinates: DataFrame, zones: DataFrame) -> DataFrame:
    """Per snapshot date: rows, rows with a cell, rows the cache places, and
    the same for distinct cells. Rows are first folded to one row per
    (date, cell), so the final counts need no distinct aggregate."""
    cached = _cached_cells(zones).withColumn("cached", F.lit(True))
    per_cell = (
        coordinates.groupBy("snapshot_date", "lon", "lat")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(cached, ["lon", "lat"], "left")
    )
    has_cell = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    is_cached = F.coalesce(F.col("cached"), F.lit(False))
    return per_cell.groupBy("snapshot_date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(has_cell, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_with_cell"),
        F.coalesce(F.sum(F.when(is_cached, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_cached"),
        F.count_if(has_cell).alias("cells"),
        F.count_if(is_cached).alias("cells_cached"),
    )


def geocoder_budget(
    coordinates: DataFrame, zones: DataFrame, parallel_requests: int = 2, pause_s: float = 0.7
) -> DataFrame:
    """Per snapshot date: cells first seen that day that the cache lacks, and
    the least time the geocoder needs for them at its pace (``parallel``
    requests at once, each success followed by ``pause_s`` seconds).

    A cell's first day comes from one combinable minimum per cell, so the
    history is never sorted.
    """
    first_seen = (
        coordinates.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .groupBy("lon", "lat")
        .agg(F.min("snapshot_date").alias("snapshot_date"), F.count(F.lit(1)).alias("rows"))
        .join(_cached_cells(zones), ["lon", "lat"], "left_anti")
    )
    per_day = first_seen.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("new_cells"), F.sum("rows").cast("bigint").alias("rows")
    )
    return per_day.withColumn(
        "min_seconds", F.ceil(F.col("new_cells") / F.lit(parallel_requests)) * F.lit(pause_s)
    )
