"""Hard negatives for training embeddings: rows of other labels that score nearly as high as an anchor's positives.

Anchors are clustered by direction. All members of a cluster share one list of
candidates, sorted once by the highest score that any member could give them:
by how far the candidate lies from the cluster's centre, less the cluster's
radius. Each member walks the list until no candidate further on can enter its
result, so the result is exact wherever the centres lie.

Spark deals the work out in tiles, each a part of a cluster and a block of
candidates. A candidate goes only to the clusters where it can score high enough.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadfeed.llm.tables import saved

#: Candidates scored at a time while walking a list.
STEP = 512
#: Anchors and candidates in a tile, on average.
TILE_ANCHORS, TILE_CANDIDATES = 2_000, 10_000


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, the shorter ones filled up with zeros."""
    values, sizes = vectors.flatten().to_numpy(zero_copy_only=False), vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    places = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found = np.zeros((len(sizes), width))
    found[rows, places] = values
    return found


def centres_of(vectors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Unit vectors that lie close to groups of the given ones: k-means by angle."""
    units = vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)[:, None]
    centres = units[np.linspace(0, len(units) - 1, min(clusters, len(units))).astype(int)]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.stack([units[nearest == k].sum(axis=0) if (nearest == k).any() else centre for k, centre in enumerate(centres)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-12)[:, None]
    return centres


def _angles(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length of each vector and its angle to each centre."""
    norms = np.linalg.norm(vectors, axis=1)
    return norms, np.arccos(np.clip(vectors @ centres.T / np.maximum(norms, 1e-12)[:, None], -1, 1))


def _nearest(centres: np.ndarray) -> Callable[[Column], Column]:
    @F.arrow_udf("cluster int, angle double, norm double")
    def run(vectors: pa.Array) -> pa.Array:
        norms, angles = _angles(matrix(vectors, centres.shape[1]), centres)
        columns = [pa.array(angles.argmin(axis=1).astype(np.int32)), pa.array(angles.min(axis=1)), pa.array(norms)]
        return pa.StructArray.from_arrays(columns, ["cluster", "angle", "norm"])

    return run


def _highest_scores(centres: np.ndarray, radius: np.ndarray, longest: np.ndarray, shortest: np.ndarray) -> Callable[[Column], Column]:
    """Per cluster, a score that none of its members exceeds with this vector."""

    @F.arrow_udf("array<double>")
    def run(vectors: pa.Array) -> pa.Array:
        norms, angles = _angles(matrix(vectors, centres.shape[1]), centres)
        closest = np.cos(np.maximum(angles - radius - 1e-6, 0)) * norms[:, None]
        highest = closest * np.where(closest > 0, longest, shortest) * (1 + 1e-9 * np.sign(closest)) + 1e-3
        return pa.ListArray.from_arrays(pa.array(np.arange(0, highest.size + 1, len(centres), dtype=np.int32)), pa.array(highest.ravel()))

    return run


def walk(anchors: pa.Table, candidates: pa.Table, most: int, same_label: bool, width: int) -> pa.Table:
    """The best candidates of every range of every anchor, from one shared list.

    A range takes scores from ``lowest`` to ``highest``; it is closed once it holds
    ``most`` candidates that score above all that follow.
    """
    if not anchors.num_rows or not candidates.num_rows:
        return pa.table({"anchor_id": pa.array([], pa.int64()), "range": pa.array([], pa.int32()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
    candidates = candidates.take(pa.array(np.argsort(-candidates["bound"].to_numpy(), kind="stable")))
    bounds, ids = candidates["bound"].to_numpy(), candidates["id"].to_numpy()
    labels = np.unique(np.concatenate([anchors["label"].to_numpy(), candidates["label"].to_numpy()]), return_inverse=True)[1]
    own_labels, labels = np.split(labels, [anchors.num_rows])
    vectors = matrix(candidates["vector"].combine_chunks(), width)
    ranges = anchors["ranges"].combine_chunks()
    owner = np.repeat(np.arange(len(ranges)), ranges.value_lengths().to_numpy())
    least, highest = (ranges.flatten().field(name).to_numpy() for name in ("lowest", "highest"))
    own, own_ids = matrix(anchors["vector"].combine_chunks(), width), anchors["id"].to_numpy()
    found = np.zeros((0, 3))  # range, score, place in the list
    floor = least.copy()
    for start in range(0, len(ids), STEP):
        open_ranges = np.flatnonzero(floor <= bounds[start])
        if not len(open_ranges):
            break
        members, member = np.unique(owner[open_ranges], return_inverse=True)
        part = slice(start, start + STEP)
        scores = own[members] @ vectors[part].T
        wrong = (own_labels[members][:, None] == labels[part]) != same_label
        scores[wrong | (own_ids[members][:, None] == ids[part])] = np.nan
        scores = scores[member]
        row, place = np.nonzero((scores >= floor[open_ranges][:, None]) & (scores <= highest[open_ranges][:, None]))
        found = np.concatenate([found, np.column_stack([open_ranges[row], scores[row, place], start + place])])
        found = found[np.lexsort((ids[found[:, 2].astype(int)], -found[:, 1], found[:, 0]))]
        first = np.searchsorted(found[:, 0], found[:, 0])
        found = found[np.arange(len(found)) - first < most]
        full, last, held = np.unique(found[::-1, 0].astype(int), return_index=True, return_counts=True)
        floor[full[held == most]] = found[::-1, 1][last[held == most]]
    at, place = found[:, 0].astype(int), found[:, 2].astype(int)
    first = np.searchsorted(owner, owner[at])
    columns = [pa.array(own_ids[owner[at]]), pa.array((at - first).astype(np.int32)), pa.array(ids[place]), pa.array(found[:, 1].astype(np.int64))]
    return pa.Table.from_arrays(columns, ["anchor_id", "range", "id", "score"])


class Clusters:
    """Anchors dealt to clusters, and what bounds their scores. Only sums per cluster reach the driver.

    The centres are fitted on at most ``sampled`` anchors.
    """

    def __init__(self, rows: DataFrame, anchors: DataFrame, clusters: int = 8, sampled: int = 4_000):
        self.rows = rows
        sizes = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
        self.width = max(sizes["width"] or 0, 1)
        self.blocks = sizes["n"] // TILE_CANDIDATES + 1
        sample = anchors.select("vector").limit(sampled).toArrow()["vector"].combine_chunks()
        self.centres = centres_of(matrix(sample, self.width), clusters) if len(sample) else np.zeros((1, self.width))
        place = _nearest(self.centres)("vector")
        self.anchors = saved(anchors.withColumn("place", place).select("id", "label", "vector", "place.*"), "anchors")
        held = self.anchors.groupBy("cluster").agg(F.max("angle"), F.max("norm"), F.min("norm"), F.count("*")).collect()
        self.bounds = np.zeros((4, len(self.centres)))
        for cluster, *values in held:
            self.bounds[:, cluster] = values

    def best(self, ranges: DataFrame, most: int, same_label: bool) -> DataFrame:
        """The ``most`` best rows of every range: highest score first, ties by smaller id.

        ``ranges`` has an anchor's ``id`` and its ``ranges``, each with the lowest and
        highest score it takes. Returns anchor_id, range (its number), id, score and rank.
        """
        radius, longest, shortest, held = self.bounds
        anchors = self.anchors.join(ranges, "id")
        floors = anchors.groupBy("cluster").agg(F.min(F.array_min("ranges.lowest"))).collect()
        floor = [float("inf")] * len(self.centres)
        for cluster, lowest in floors:
            floor[cluster] = lowest
        parts = F.array(*[F.lit(int(n) // TILE_ANCHORS + 1) for n in held])
        reach = self.rows.withColumn("highest", _highest_scores(self.centres, radius, longest, shortest)("vector"))
        candidates = reach.select("id", "label", "vector", F.posexplode("highest").alias("cluster", "bound")).where(F.col("bound") >= F.get(F.array(*map(F.lit, floor)), "cluster"))
        part_of = lambda column, n: F.pmod(F.xxhash64(column), n).cast("int")
        candidates = candidates.withColumn("part", F.explode(F.sequence(F.lit(0), F.get(parts, "cluster") - 1)))
        candidates = candidates.withColumn("block", part_of("id", F.lit(self.blocks)))
        anchors = anchors.withColumn("part", part_of("id", F.get(parts, "cluster")))
        anchors = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(self.blocks - 1))))
        tile, width = ["cluster", "part", "block"], self.width

        def run(some: pa.Table, others: pa.Table) -> pa.Table:
            return walk(some, others, most, same_label, width)

        found = anchors.groupBy(tile).cogroup(candidates.groupBy(tile)).applyInArrow(run, "anchor_id bigint, range int, id bigint, score bigint")
        order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, from_percent: int = 50, to_percent: int = 95
) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``rows`` has ``id`` (bigint), ``label`` and ``vector``, whose components are whole
    numbers; a score is an inner product, exact below 2**53. An anchor's positives
    are the rows of its label that score highest. A positive's negatives are the
    highest-scoring rows of other labels whose score is from ``from_percent`` to
    ``to_percent`` of the positive's. Ties go to the smaller id.

    Rows with a null id, label or vector or a component that is null or not finite
    take no part. Of rows with one id the greatest by label, then vector, counts.
    A shorter vector ends in zeros. Returns anchor_id, positive_id, rank (from 1),
    negative_id and both scores; a positive without negatives gives no row.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.select(F.col("id").cast("bigint").alias("id"), F.col("label").cast("string").alias("label"), F.col("vector").cast("array<double>").alias("vector"))
    usable = usable.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    usable = saved(usable.groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "vectors")
    clusters = Clusters(usable, usable.where(is_anchor))

    every = F.array(F.struct(F.lit(float("-inf")).alias("lowest"), F.lit(float("inf")).alias("highest")))
    near = saved(clusters.best(clusters.anchors.select("id", every.alias("ranges")), positives, same_label=True), "positives")
    # A score s is in range when from_percent * positive <= 100 * s <= to_percent * positive.
    lowest, highest = F.ceil(F.col("score") * from_percent / 100), F.floor(F.col("score") * to_percent / 100)
    limits = near.select("anchor_id", F.struct("rank", "id", "score", lowest.cast("double").alias("lowest"), highest.cast("double").alias("highest")).alias("limit"))
    limits = limits.where("limit.lowest <= limit.highest").groupBy("anchor_id").agg(F.array_sort(F.collect_list("limit")).alias("ranges"))
    limits = saved(limits.withColumnRenamed("anchor_id", "id"), "ranges")
    found = clusters.best(limits, negatives, same_label=False).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
    positive = limits.select(F.col("id").alias("anchor_id"), F.posexplode("ranges").alias("range", "positive"))
    return found.join(positive, ["anchor_id", "range"]).select(
        "anchor_id", F.col("positive.id").alias("positive_id"), "rank", "negative_id", F.col("positive.score").alias("positive_score"), "negative_score"
    )
