"""Overlapping rectangles as an equi-join.

Spark has no interval or spatial join. Each rectangle is listed under every
grid cell it touches; rectangles sharing a cell are tested exactly, and a
pair is kept only in the cell holding the lower-left corner of the overlap,
so every overlapping pair comes out exactly once without a cartesian
product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPSILON = 1e-9


def _cells(rects: DataFrame, cell_degrees: float) -> DataFrame:
    lo_x = F.floor(F.col("min_lon") / cell_degrees)
    hi_x = F.floor(F.col("max_lon") / cell_degrees)
    lo_y = F.floor(F.col("min_lat") / cell_degrees)
    hi_y = F.floor(F.col("max_lat") / cell_degrees)
    return (
        rects.withColumn("cx", F.explode(F.sequence(lo_x, F.greatest(lo_x, hi_x))))
        .withColumn("cy", F.explode(F.sequence(lo_y, F.greatest(lo_y, hi_y))))
    )


def overlapping_pairs(
    rects: DataFrame, cell_degrees: float = 0.25, epsilon: float = EPSILON
) -> DataFrame:
    """Unordered pairs of rectangles overlapping by more than ``epsilon`` on
    both axes. ``rects`` has ``id`` and the four bounds, plus any columns to
    carry along; output columns are prefixed ``a_`` and ``b_`` with
    ``a_id < b_id``, plus ``overlap_width`` and ``overlap_height``."""
    cols = rects.columns
    cells = _cells(rects, cell_degrees)
    a = cells.select(*[F.col(c).alias(f"a_{c}") for c in cols], "cx", "cy")
    b = cells.select(*[F.col(c).alias(f"b_{c}") for c in cols], "cx", "cy")
    joined = a.join(b, ["cx", "cy"]).where(F.col("a_id") < F.col("b_id"))
    x0 = F.greatest("a_min_lon", "b_min_lon")
    y0 = F.greatest("a_min_lat", "b_min_lat")
    width = F.least("a_max_lon", "b_max_lon") - x0
    height = F.least("a_max_lat", "b_max_lat") - y0
    return joined.where(
        (width > epsilon)
        & (height > epsilon)
        & (F.floor(x0 / cell_degrees) == F.col("cx"))
        & (F.floor(y0 / cell_degrees) == F.col("cy"))
    ).select(
        *[f"a_{c}" for c in cols], *[f"b_{c}" for c in cols],
        width.alias("overlap_width"), height.alias("overlap_height"),
    )


def boxes_holding(points: DataFrame, boxes: DataFrame, cell_degrees: float = 0.5) -> DataFrame:
    """Pairs of a point (``lon``, ``lat``) and a box that holds it, edges included, with the columns of both."""
    keyed = points.withColumn("cx", F.floor(F.col("lon") / cell_degrees)).withColumn("cy", F.floor(F.col("lat") / cell_degrees))
    inside = F.col("lon").between(F.col("min_lon"), F.col("max_lon")) & F.col("lat").between(F.col("min_lat"), F.col("max_lat"))
    return keyed.join(_cells(boxes, cell_degrees), ["cx", "cy"]).where(inside).drop("cx", "cy")
