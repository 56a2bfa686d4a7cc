"""Incident geometry reduced to a 0.01 degree cell.

Geometry arrives as JSON text that is either a bare point ``[lon, lat]`` or
a list of vertices. Everything here is a higher-order function evaluated in
the JVM; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line or polygon ring starts with two opening brackets.
_NESTED = r"^\s*\[\s*\["
# An empty list has no vertex at all.
_EMPTY = r"^\s*\[\s*\]\s*$"


def normalize_vertices(coordinates_json: Column) -> Column:
    """JSON point or vertex list to ``array<array<double>>``.

    The shape of the text decides, not the declared geometry type: a bare
    point is wrapped into a one-vertex list, an empty list stays empty.
    """
    as_list = F.when(
        coordinates_json.rlike(_NESTED) | coordinates_json.rlike(_EMPTY),
        coordinates_json,
    ).otherwise(F.concat(F.lit("["), coordinates_json, F.lit("]")))
    return F.from_json(as_list, "array<array<double>>")


def vertex_count(vertices: Column) -> Column:
    """Number of vertices; 0 for an empty list."""
    return F.size(vertices)


def round2(x: Column) -> Column:
    """Two decimals, halves away from zero."""
    return F.round(x, 2)


def _axis_mean(vertices: Column, axis: int) -> Column:
    values = F.filter(
        F.transform(vertices, lambda p: F.get(p, axis)), lambda v: v.isNotNull()
    )
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.size(values) > 0, total / F.size(values))


def cell_of(vertices: Column) -> tuple[Column, Column]:
    """Unweighted mean of the vertices on each axis, rounded to the cell.

    Vertices lacking a number are skipped on that axis only; with no usable
    number the axis is null. This is the mean of the vertices, not the
    midpoint along the line.
    """
    return round2(_axis_mean(vertices, 0)), round2(_axis_mean(vertices, 1))
