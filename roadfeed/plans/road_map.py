"""How much of the road network incidents affected, cell by cell along their whole course."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfeed.functions.sphere import distance_km
from roadfeed.sources.responses import incidents_of, with_body_parts

#: Cells to a degree.
CELLS = 100


def _crossings(start: Column, end: Column) -> Column:
    """Where a step crosses whole numbers on one axis, as shares of its length."""
    low, high = F.ceil(F.least(start, end)), F.floor(F.greatest(start, end))
    shares = F.transform(F.sequence(low, high), lambda line: (line - start) / (end - start))
    return F.when((start != end) & (low <= high), shares).otherwise(F.array().cast("array<double>"))


def _pairs(values: Column, pair: str) -> Column:
    """A struct of each value and the next one."""
    following = F.slice(values, F.lit(2), F.greatest(F.size(values) - 1, F.lit(0)))
    both = F.arrays_zip(F.slice(values, F.lit(1), F.size(following)).alias("a"), following.alias("b"))
    return F.explode(both).alias(pair)


def km_by_cell(lines: DataFrame) -> DataFrame:
    """Kilometres of all ``vertices`` lines inside each cell of 0.01°, centred on hundredths of a degree.

    Vertices without two numbers are skipped. A step between two vertices is
    straight in degrees and takes the short way around the earth; its great-circle
    length is shared out by the part of the step in each cell.
    """
    usable = F.filter("vertices", lambda p: F.get(p, 0).isNotNull() & F.get(p, 1).isNotNull())
    steps = lines.select(_pairs(usable, "step")).select(
        *[F.col(f"step.{end}")[axis].alias(f"{name}_{end}") for end in "ab" for axis, name in enumerate(("lon", "lat"))]
    )
    around = F.col("lon_b") - F.round((F.col("lon_b") - F.col("lon_a")) / 360) * 360
    steps = steps.withColumn("km", distance_km(*map(F.col, ("lon_a", "lat_a", "lon_b", "lat_b")))).withColumn("lon_b", around)
    # Counted in cells, with borders at whole numbers.
    steps = steps.select("km", *[(F.col(name) * CELLS + 0.5).alias(name) for name in ("lon_a", "lat_a", "lon_b", "lat_b")])
    cuts = F.concat(F.array(F.lit(0.0), F.lit(1.0)), _crossings(F.col("lon_a"), F.col("lon_b")), _crossings(F.col("lat_a"), F.col("lat_b")))
    parts = steps.where("km > 0").select("*", _pairs(F.array_sort(cuts), "part"))
    middle, share = (F.col("part.a") + F.col("part.b")) / 2, F.col("part.b") - F.col("part.a")
    cell = lambda name: F.floor(F.col(f"{name}_a") + middle * (F.col(f"{name}_b") - F.col(f"{name}_a")))
    inside = parts.where(share > 1e-12).select(cell("lon").alias("x"), cell("lat").alias("y"), (share * F.col("km")).alias("km"))
    half = 180 * CELLS
    east = F.pmod(F.col("x") + half - 1, F.lit(2 * half)) - half + 1
    return inside.groupBy((east / CELLS).alias("lon"), (F.col("y") / CELLS).alias("lat")).agg(F.sum("km").alias("km"))


def affected_road_map(responses: DataFrame) -> DataFrame:
    """Kilometres affected in each cell, summed over incidents and days.

    An incident counts once a day, with the course reported last. Replayed landings change nothing.
    """
    incidents = incidents_of(with_body_parts(responses).where("outcome = 'ok'"), "fetched_at")
    last = F.max_by("vertices", F.struct("fetched_at", "response_id", "pos"))
    own = incidents.select(F.col("incident.properties.id").alias("id"), "snapshot_date", "fetched_at", "response_id", "pos", "vertices")
    courses = own.where("id IS NOT NULL").groupBy("snapshot_date", "id").agg(last.alias("vertices"))
    return km_by_cell(courses).withColumnRenamed("km", "km_days")
