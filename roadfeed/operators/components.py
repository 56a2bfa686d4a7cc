"""Connected components of a graph held as DataFrames.

The edges are rewired in alternating steps until every vertex hangs directly
on the smallest vertex of its component. A step links the neighbours of each
vertex to the smallest of them; long chains fold up, so the number of rounds
grows with the logarithm of their length. Each step is one combinable
aggregate and one join: no vertex's neighbourhood is gathered in one place,
and the rows never outnumber the edges by more than the vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _link_larger(edges: DataFrame) -> DataFrame:
    """Hang every neighbour larger than a vertex on the smallest in the vertex's neighbourhood."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    return (
        both.join(least, "high")
        .where(F.col("low") > F.col("high"))
        .select(F.col("low").alias("high"), F.least("high", "least").alias("low"))
        .distinct()
    )


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Hang a vertex and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where(F.col("low") != F.col("least"))
    return (
        moved.select(F.col("low").alias("high"), F.col("least").alias("low"))
        .unionByName(least.withColumnRenamed("least", "low"))
        .distinct()
    )


def star_forest(edges: DataFrame) -> tuple[DataFrame, int]:
    """``edges(high, low)`` with high > low, rewired so that ``low`` is the
    smallest vertex of the component, and the number of rounds taken."""
    seen, rounds = None, 0
    while True:
        edges = _link_smaller(_link_larger(edges)).checkpoint()
        rounds += 1
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges, rounds
        seen = state


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices(id)``, ``edges(src, dst)`` -> ``(id, component)`` where
    component is the smallest id of the vertex's component. Ids may be any
    orderable type; edges to unknown vertices are ignored."""
    ids = vertices.select("id").distinct()
    known = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
        .distinct()
        .join(ids.withColumnRenamed("id", "high"), "high", "left_semi")
        .join(ids.withColumnRenamed("id", "low"), "low", "left_semi")
    )
    forest, _ = star_forest(known)
    return ids.join(forest.withColumnRenamed("high", "id"), "id", "left").select("id", F.coalesce("low", "id").alias("component"))
