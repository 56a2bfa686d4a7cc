"""Country boxes cut into request tiles, and the tile list's upkeep:
overlaps between tiles, overlap clusters and tiles that ever returned data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfeed.functions.sphere import EARTH_KM
from roadfeed.operators.components import connected_components
from roadfeed.operators.overlap import boxes_holding, overlapping_pairs
from roadfeed.plans.zones import cell_servers
from roadfeed.sources.boxes import scan_country_boxes
from roadfeed.sources.responses import server_used, with_body_parts
from roadfeed.sources.tile_list import BOUNDS, plain_number, scan_tile_list

# Kilometres per degree the tiler assumes, and the target tile side (km):
# sqrt of the 10,000 km2 tile area.
KM_PER_DEGREE_LON = 111
KM_PER_DEGREE_LAT = 85
TILE_SIDE_KM = 100


def _bbox_text() -> Column:
    """The four bounds as a tile list writes them; the numbers read back exactly."""
    return F.concat_ws(",", *[plain_number(F.col(bound)) for bound in BOUNDS])


def supported_boxes(box_entries: DataFrame, supported_codes: DataFrame) -> DataFrame:
    """Typed boxes of allow-listed codes; a code listed twice still gives one
    box (a semi-join), listed codes without a box give nothing."""
    boxes = scan_country_boxes(box_entries)
    return boxes.join(
        supported_codes.select(F.col("code").alias("country")), "country", "left_semi"
    )


def _grid_sizes(km_lon: float, km_lat: float, side_km: float) -> tuple[Column, Column]:
    nx = F.greatest(F.lit(1).cast("bigint"), F.ceil((F.col("max_lon") - F.col("min_lon")) * km_lon / side_km))
    ny = F.greatest(F.lit(1).cast("bigint"), F.ceil((F.col("max_lat") - F.col("min_lat")) * km_lat / side_km))
    return nx.cast("bigint"), ny.cast("bigint")


def grid_sizes(
    boxes: DataFrame,
    km_lon: float = KM_PER_DEGREE_LON,
    km_lat: float = KM_PER_DEGREE_LAT,
    side_km: float = TILE_SIDE_KM,
) -> DataFrame:
    """Per box: tiles along each axis, their count and step in degrees."""
    nx, ny = _grid_sizes(km_lon, km_lat, side_km)
    sized = boxes.withColumn("nx", nx).withColumn("ny", ny)
    return sized.select(
        "country", "nx", "ny", (F.col("nx") * F.col("ny")).alias("tiles"),
        ((F.col("max_lon") - F.col("min_lon")) / F.col("nx")).alias("lon_step"),
        ((F.col("max_lat") - F.col("min_lat")) / F.col("ny")).alias("lat_step"),
    )


def tile_boxes(
    boxes: DataFrame,
    km_lon: float = KM_PER_DEGREE_LON,
    km_lat: float = KM_PER_DEGREE_LAT,
    side_km: float = TILE_SIDE_KM,
) -> DataFrame:
    """One row per grid tile of each box.

    A tile's low edge is ``min + index * step`` and its high edge that plus
    one step, so neighbouring tiles share edges and the grid covers the box.
    """
    nx, ny = _grid_sizes(km_lon, km_lat, side_km)
    sized = (
        boxes.withColumn("nx", nx).withColumn("ny", ny)
        .withColumn("lon_step", (F.col("max_lon") - F.col("min_lon")) / F.col("nx"))
        .withColumn("lat_step", (F.col("max_lat") - F.col("min_lat")) / F.col("ny"))
    )
    cells = (
        sized.withColumn("i", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("nx") - 1)))
        .withColumn("j", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("ny") - 1)))
    )
    lo_lon = F.col("min_lon") + F.col("i") * F.col("lon_step")
    lo_lat = F.col("min_lat") + F.col("j") * F.col("lat_step")
    out = cells.select(
        F.concat_ws("-", F.col("country"), F.col("i").cast("string"), F.col("j").cast("string")).alias("tile_id"),
        "country", "name", "i", "j",
        lo_lon.alias("min_lon"), lo_lat.alias("min_lat"), "lon_step", "lat_step",
    )
    return out.select(
        "tile_id", "country", "name", "i", "j", "min_lon", "min_lat",
        (F.col("min_lon") + F.col("lon_step")).alias("max_lon"),
        (F.col("min_lat") + F.col("lat_step")).alias("max_lat"),
    )


def unboxed_supported_codes(box_entries: DataFrame, supported_codes: DataFrame) -> DataFrame:
    """Allow-listed codes with no box: never tiled, so never fetched."""
    listed = supported_codes.where(F.col("code").isNotNull()).groupBy("code").agg(
        F.count(F.lit(1)).alias("listed")
    )
    return listed.join(box_entries.select("code"), "code", "left_anti")


def _listed_rects(tile_list: DataFrame) -> DataFrame:
    return scan_tile_list(tile_list).where(F.col("min_lon").isNotNull())


def overlapping_tiles(tile_list: DataFrame, cell_degrees: float = 0.25) -> DataFrame:
    """Pairs of listed tiles from different countries that overlap by more
    than 1e-9 degrees on both axes, with the overlap as a fraction of the
    smaller tile. A null country differs from every country."""
    rects = _listed_rects(tile_list).select(
        F.col("tile_id").alias("id"), "country", "min_lon", "min_lat", "max_lon", "max_lat"
    )
    pairs = overlapping_pairs(rects, cell_degrees=cell_degrees)
    differ = ~F.col("a_country").eqNullSafe(F.col("b_country")) | F.col("a_country").isNull()

    def area(p: str) -> Column:
        return (F.col(f"{p}_max_lon") - F.col(f"{p}_min_lon")) * (F.col(f"{p}_max_lat") - F.col(f"{p}_min_lat"))

    return pairs.where(differ).select(
        F.col("a_id").alias("tile_a"), F.col("b_id").alias("tile_b"),
        (F.col("overlap_width") * F.col("overlap_height") / F.least(area("a"), area("b"))).alias("overlap_fraction"),
    )


def overlap_tile_groups(tile_list: DataFrame, cell_degrees: float = 0.25) -> DataFrame:
    """Clusters of listed tiles joined by chains of overlaps, whatever their
    countries. A tile without overlaps is its own group."""
    rects = _listed_rects(tile_list).select(
        F.col("tile_id").alias("id"), "country", "min_lon", "min_lat", "max_lon", "max_lat"
    )
    edges = overlapping_pairs(rects, cell_degrees=cell_degrees).select(
        F.col("a_id").alias("src"), F.col("b_id").alias("dst")
    )
    groups = connected_components(rects.select("id"), edges)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("id").alias("tile_id"), F.col("component").alias("group_id"), "group_size"
    )


def _area_km2(min_lon: Column, min_lat: Column, max_lon: Column, max_lat: Column) -> Column:
    """Area of a rectangle in degrees on the sphere."""
    return EARTH_KM**2 * F.radians(max_lon - min_lon) * (F.sin(F.radians(max_lat)) - F.sin(F.radians(min_lat)))


def split_oversized_tiles(tile_list: DataFrame, most_km2: float = 10_000.0) -> DataFrame:
    """Listed tiles cut from west to east into the fewest equal strips that the
    incident API accepts. A tile within the limit stays whole; unreadable boxes
    are left out."""
    corners = [F.col(bound) for bound in BOUNDS]
    parts = F.greatest(F.ceil(_area_km2(*corners) / most_km2), F.lit(1).cast("bigint"))
    cut = _listed_rects(tile_list).withColumn("parts", parts).withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    edge = lambda n: F.when(n == F.col("parts"), F.col("max_lon")).otherwise(F.col("min_lon") + n * (F.col("max_lon") - F.col("min_lon")) / F.col("parts"))
    strips = cut.select(
        "tile_id", "part", "parts", "country", "server",
        edge(F.col("part")).alias("min_lon"), "min_lat", edge(F.col("part") + 1).alias("max_lon"), "max_lat",
    )
    return strips.withColumn("area_km2", _area_km2(*corners))


def as_tile_list(strips: DataFrame) -> DataFrame:
    """Strips as rows of a tile list; a strip of a cut tile gets its number behind the tile's id."""
    name = F.when(F.col("parts") > 1, F.concat_ws("-", "tile_id", "part")).otherwise(F.col("tile_id"))
    return strips.select(name.alias("tile_id"), "country", _bbox_text().alias("bbox"), "server")


def productive_tiles(tile_list: DataFrame, responses: DataFrame) -> DataFrame:
    """Listed tiles whose requests ever returned at least one incident, with
    how many distinct responses did and their incident total."""
    hits = (
        with_body_parts(responses)
        .where((F.col("outcome") == "ok") & (F.col("incident_count") > 0))
        .select("tile_id", "response_id", "incident_count")
        .dropDuplicates(["response_id"])
        .groupBy("tile_id")
        .agg(F.count(F.lit(1)).alias("responses"), F.sum("incident_count").alias("incidents"))
    )
    return tile_list.join(hits, "tile_id", "inner").select(
        "tile_id", "country", "bbox", "server",
        F.col("responses").cast("bigint").alias("responses"),
        F.col("incidents").cast("bigint").alias("incidents"),
    )


def tile_yield(tile_list: DataFrame, responses: DataFrame) -> DataFrame:
    """Per listed tile: days with a usable answer, incidents returned, and
    incidents per day and per square degree per day, to choose tiles to drop
    or split. Tiles never answered have zero days; unparsable boxes a null
    area."""
    answers = (
        with_body_parts(responses)
        .where(F.col("outcome") == "ok")
        .select("tile_id", "response_id", "snapshot_date", F.coalesce("incident_count", F.lit(0)).alias("n"))
        .dropDuplicates(["response_id"])
        .groupBy("tile_id", "snapshot_date")
        .agg(F.sum("n").alias("n"))
        .groupBy("tile_id")
        .agg(F.count(F.lit(1)).alias("answered_days"), F.sum("n").cast("bigint").alias("incidents"))
    )
    rects = scan_tile_list(tile_list)
    area = (F.col("max_lon") - F.col("min_lon")) * (F.col("max_lat") - F.col("min_lat"))
    out = rects.join(answers, "tile_id", "left").select(
        "tile_id", "country", area.alias("area_sq_degrees"),
        F.coalesce("answered_days", F.lit(0)).cast("bigint").alias("answered_days"),
        F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"),
    )
    per_day = F.when(F.col("answered_days") > 0, F.col("incidents") / F.col("answered_days"))
    return out.withColumn("incidents_per_day", per_day).withColumn(
        "incidents_per_day_per_sq_degree",
        F.when(F.col("area_sq_degrees") > 0, F.col("incidents_per_day") / F.col("area_sq_degrees")),
    )


def build_tile_list(tiles: DataFrame, coordinates: DataFrame) -> DataFrame:
    """The grid's tiles worth fetching, in the form of the tile list.

    Each cell with known incidents belongs to the tile that holds it and holds the
    most cells, ties to the smaller tile_id. Tiles without a cell of their own are
    left out, so neighbours' overlapping grids aren't fetched twice. A tile goes
    through the endpoint that its cells were first seen with, by name.
    """
    cells = cell_servers(coordinates).select("lon", "lat", "server")
    held = boxes_holding(cells, tiles.select("tile_id", *BOUNDS)).select("tile_id", "lon", "lat", "server").checkpoint()
    sizes = held.groupBy("tile_id").agg(F.count("*").alias("n"))
    fullest = F.min(F.struct((-F.col("n")).alias("fewer"), "tile_id"))
    owners = held.join(sizes, "tile_id").groupBy("lon", "lat").agg(fullest.alias("owner"), F.min("server").alias("server"))
    owned = owners.groupBy(F.col("owner.tile_id").alias("tile_id")).agg(F.min("server").alias("server"), F.count("*").alias("cells"))
    return tiles.join(owned, "tile_id").select("tile_id", "country", _bbox_text().alias("bbox"), server_used(F.col("server")).alias("server"), "cells")
