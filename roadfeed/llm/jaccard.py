"""Near-duplicate documents: an exact Jaccard self-join on word n-grams.

A document is the set of its distinct n-grams, as 64-bit hashes. The order of
the hashes is the global order of n-grams. It is cut into fragments, the same
for all documents of similar size, with one fragment more than two similar
sets can differ in: they agree on a whole fragment. So documents meet by the
hash of a fragment's n-grams, not by single n-grams that thousands may share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadfeed.llm.tables import saved, sent_if_small
from roadfeed.llm.words import Words, mixed, run_hashes, slices, text_buffers, words_of
from roadfeed.operators.components import star_forest


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes, sorted within each row, and each row's offset.

    A row with fewer than n words has one n-gram, its whole sequence.
    """
    counts = np.diff(words.first)
    grams = run_hashes(words.hashes, n)
    rows = words.row()
    whole = np.flatnonzero(rows[: len(grams)] == rows[n - 1 :]) if len(grams) else np.zeros(0, np.int64)
    hashes, owner = grams[whole], rows[whole]
    for length in range(1, n):
        short = np.flatnonzero(counts == length)
        if len(short):
            hashes = np.concatenate([hashes, run_hashes(words.hashes, length)[words.first[short]] + np.uint64(length)])
            owner = np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


class SizeClasses:
    """Ranges of set sizes. Two similar sets meet in the range of the larger one.

    Each range has its own number of fragments: SPARE times as many as two of
    its sets can differ in, so that similar sets agree on several of them.
    """

    SPARE = Fraction(2)

    def __init__(self, similarity: Fraction):
        self.similarity = similarity
        growth = max(Fraction(3, 2), 1 / similarity)
        lows = [1]
        while lows[-1] < 1 << 40:
            lows.append(int(lows[-1] * growth) + 1)
        self.lows = np.array(lows)

    def own(self, sizes: np.ndarray) -> np.ndarray:
        return np.maximum(np.searchsorted(self.lows, sizes, "right") - 1, 0)

    def reaches_next(self, sizes: np.ndarray) -> np.ndarray:
        """Whether a larger partner can be in the next range."""
        return sizes * self.similarity.denominator >= self.lows[self.own(sizes) + 1] * self.similarity.numerator

    def fragments(self, size_class: np.ndarray) -> np.ndarray:
        """Fragments of a range; one where only equal sets are similar."""
        off = (1 - self.similarity) / (1 + self.similarity) * 2
        most_off = (self.lows[size_class + 1] - 1) * off.numerator // off.denominator
        return most_off * self.SPARE.numerator // self.SPARE.denominator + 1

    def most_off(self, sizes: np.ndarray) -> np.ndarray:
        """Elements in which a set and any similar one can differ."""
        return sizes * (self.similarity.denominator - self.similarity.numerator) // self.similarity.numerator


def signatures(
    hashes: np.ndarray, offsets: np.ndarray, rows: np.ndarray, size_class: np.ndarray, classes: SizeClasses
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fragment hashes of the sets in ``rows``, each row's offset in them, and how many a similar set has too, at least."""
    sizes = np.diff(offsets)
    fragments = classes.fragments(size_class)
    rows, size_class, fragments = (x[fragments > 1] for x in (rows, size_class, fragments))
    agreed = np.zeros(len(sizes), np.int64)
    if not len(rows):
        return np.zeros(0, np.uint64), np.zeros(len(sizes) + 1, np.int64), agreed
    base = np.cumsum(fragments) - fragments
    each = np.repeat(np.arange(len(rows)), sizes[rows])
    own = hashes[np.arange(len(each)) + np.repeat(offsets[rows] - (np.cumsum(sizes[rows]) - sizes[rows]), sizes[rows])]
    at = base[each] + ((own >> np.uint64(32)) * fragments[each].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    content = np.zeros(fragments.sum(), np.uint64)
    content[at[starts]] = np.add.reduceat(mixed(own), starts)
    filled = np.zeros(len(content), bool)
    filled[at[starts]] = True
    row = np.repeat(np.arange(len(rows)), fragments)
    # An empty fragment says little. It counts only where all others may differ.
    surely = np.add.reduceat(filled.astype(np.int64), base) - classes.most_off(sizes[rows])
    agreed[rows] = np.maximum(surely, 1)
    place = (np.arange(len(content)) - base[row]).astype(np.uint64) * np.uint64(64) + size_class[row].astype(np.uint64)
    used = filled | (surely < 1)[row]
    found = mixed(content + mixed(place + np.uint64(1)))[used]
    return found, np.searchsorted(rows[row[used]], np.arange(len(sizes) + 1)), agreed


SETS = "doc_id {id}, size bigint, content_a bigint, content_b bigint"
FRAGMENTS = "doc_id {id}, own array<bigint>, own_agreed bigint, next array<bigint>, next_agreed bigint"
GRAMS = "doc_id {id}, part int, grams array<bigint>"
# Parts of the global n-gram order whose overlaps are counted separately.
PARTS = 8


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def _sets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Size and digest of each row's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, offsets = shingle_sets(words_of(*text_buffers(batch.column("text")), lower=True), words)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes))])
            other = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes ^ np.uint64(0x5851F42D4C957F2D)))])
            digests = [pa.array((x[offsets[1:]] - x[offsets[:-1]]).view(np.int64)) for x in (total, other)]
            columns = [batch.column("doc_id"), pa.array(np.diff(offsets)), *digests]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "content_a", "content_b"])

    return run


def _fragments(words: int, similarity: Fraction) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = SizeClasses(similarity)
        for batch in slices(batches, "text"):
            hashes, offsets = shingle_sets(words_of(*text_buffers(batch.column("text")), lower=True), words)
            sizes = np.diff(offsets)
            rows, up = np.flatnonzero(sizes), np.flatnonzero((sizes > 0) & classes.reaches_next(sizes))
            own, own_offsets, own_agreed = signatures(hashes, offsets, rows, classes.own(sizes[rows]), classes)
            further, next_offsets, next_agreed = signatures(hashes, offsets, up, classes.own(sizes[up]) + 1, classes)
            columns = [
                batch.column("doc_id"),
                _lists(own, own_offsets),
                pa.array(own_agreed),
                _lists(further, next_offsets),
                pa.array(next_agreed),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "own", "own_agreed", "next", "next_agreed"])

    return run


def _grams(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, offsets = shingle_sets(words_of(*text_buffers(batch.column("text")), lower=True), words)
            row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            part = row * PARTS + (hashes >> np.uint64(61)).astype(np.int64)
            lists = _lists(hashes, np.searchsorted(part, np.arange(batch.num_rows * PARTS + 1)))
            ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(batch.num_rows), PARTS)))
            parts = pa.array(np.tile(np.arange(PARTS, dtype=np.int32), batch.num_rows))
            yield pa.RecordBatch.from_arrays([ids, parts, lists], ["doc_id", "part", "grams"])

    return run


def _rare_fragments(fragments: DataFrame, distinct: DataFrame) -> DataFrame:
    """The fragments by which each of the ``distinct`` sets meets all that are similar to it.

    Two similar documents have at least ``agreed`` fragments in common. So each
    can leave out its ``agreed`` - 1 most frequent ones, and they still meet by
    the rarest that they share. Documents that share only what many others have
    too don't meet.

    ``fragments`` is worked out twice, as that takes less than to store it.
    """
    ranges = F.array(
        F.struct(F.lit(0).alias("range"), F.col("own_agreed").alias("agreed"), F.col("own").alias("signatures")),
        F.struct(F.lit(1).alias("range"), F.col("next_agreed").alias("agreed"), F.col("next").alias("signatures")),
    )
    held = (
        fragments.where("doc_id IS NOT NULL")
        .select("doc_id", F.explode(ranges).alias("in"))
        .select("doc_id", "in.range", "in.agreed", F.explode("in.signatures").alias("signature"))
    )
    shared = saved(held.groupBy("signature").agg(F.count("*").alias("holders")).where("holders > 1"), "shared-fragments")
    frequent_first = Window.partitionBy("doc_id", "range").orderBy(F.desc("holders"), "signature")
    return saved(
        held.join(shared, "signature")
        .withColumn("place", F.row_number().over(frequent_first))
        .where("place >= agreed")
        .join(distinct, "doc_id", "left_semi")
        .select("doc_id", "signature")
        .distinct(),
        "rare-fragments",
    )


def _first_meetings(rare: DataFrame) -> DataFrame:
    """Sets that have a fragment in common with others, each next to the first document that has it."""
    pivots = rare.groupBy("signature").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")).where("pivot < last")
    return rare.join(pivots.drop("last"), "signature").where("doc_id != pivot").select("doc_id", "pivot").distinct()


def _open_meetings(rare: DataFrame, judged: DataFrame, groups: DataFrame) -> DataFrame:
    """Sets of different ``groups`` that have a fragment in common, next to one pivot for all that have it.

    A set stands near the first pivot that is similar to it, or else itself.
    The smallest of these is the fragment's pivot. So the copies of one text
    meet at that text, whichever of their fragments they share, and not again
    at every copy that happens to be the first with some fragment.
    """
    near = judged.where("similar").groupBy("doc_id").agg(F.min("pivot").alias("near"))
    placed = (
        rare.join(near, "doc_id", "left")
        .join(groups.select(F.col("high").alias("doc_id"), F.col("low").alias("component")), "doc_id", "left")
        .select("signature", "doc_id", F.coalesce("near", "doc_id").alias("near"), F.coalesce("component", "doc_id").alias("component"))
    )
    # Two sets alone with a fragment have been compared already.
    apart = (
        placed.groupBy("signature")
        .agg(F.min("near").alias("pivot"), F.min("component").alias("first"), F.max("component").alias("last"), F.count("*").alias("holders"))
        .where("first != last AND holders > 2")
    )
    return placed.join(apart.select("signature", "pivot"), "signature").where("doc_id != pivot").select("doc_id", "pivot").distinct()


def _with_pivots(pairs: DataFrame, grams: DataFrame, *more: Column) -> DataFrame:
    """Per pair and part of the n-gram order: the sizes, the overlap and ``more`` of ``grams`` and ``pivot_grams``."""
    return (
        pairs.join(grams, "doc_id")
        .join(grams.select(F.col("doc_id").alias("pivot"), "part", F.col("grams").alias("pivot_grams")), ["pivot", "part"])
        .select(
            "doc_id",
            "pivot",
            F.size("grams").alias("size"),
            F.size("pivot_grams").alias("pivot_size"),
            F.size(F.array_intersect("grams", "pivot_grams")).alias("common"),
            *more,
        )
    )


def _judged(partial: DataFrame, similarity: Fraction) -> DataFrame:
    """Per pair: the sizes, the number of n-grams that only one set has, ``d``, and whether the two are similar."""
    return (
        partial.groupBy("pivot", "doc_id")
        .agg(F.sum("size").alias("size"), F.sum("pivot_size").alias("pivot_size"), F.sum("common").alias("common"))
        .withColumn("d", F.col("size") + F.col("pivot_size") - 2 * F.col("common"))
        .withColumn("similar", F.col("common") * similarity.denominator >= (F.col("common") + F.col("d")) * similarity.numerator)
    )


def _around_pivots(judged: DataFrame, partial: DataFrame, groups: DataFrame, similarity: Fraction) -> DataFrame:
    """Links between documents of different ``groups`` that met the same pivot, where at least one isn't similar to it.

    Two sets differ in d + d' - 2c n-grams, if they differ from the pivot in d
    and d', c of them the same. For similar sets that aren't both similar to
    the pivot, c is over half of d. So they share one of the rarest of these
    n-grams; the many that documents near a pivot have alone link nothing.
    """
    t, off = similarity, (1 - similarity) / (1 + similarity)
    open_pivots = judged.groupBy("pivot").agg(F.count("*").alias("n"), F.min("similar").alias("all")).where("n > 1 AND NOT all")
    off_rows = (
        partial.join(open_pivots.select("pivot"), "pivot").select("pivot", "doc_id", F.explode("off").alias("gram"))
    )
    common = off_rows.groupBy("pivot", "gram").agg(F.count("*").alias("holders")).where("holders > 1")
    per_doc = Window.partitionBy("pivot", "doc_id")
    grouped = judged.join(groups.select(F.col("high").alias("doc_id"), F.col("low").alias("component")), "doc_id", "left")
    ranked = saved(
        off_rows.join(common, ["pivot", "gram"])
        .join(grouped.withColumn("component", F.coalesce("component", "doc_id")), ["pivot", "doc_id"])
        .withColumn("held", F.count("*").over(per_doc))
        .withColumn("rank", F.col("d") - F.col("held") + F.row_number().over(per_doc.orderBy("holders", "gram"))),
        "differences",
    )
    a, b = off.numerator, off.denominator
    least = F.greatest(F.expr(f"(d * {b} + (pivot_size - size) * {a}) div {2 * b} + 1"), F.lit(1))
    least_open = F.greatest(F.expr(f"d - (size * {t.denominator - t.numerator}) div {t.numerator}"), F.lit(1))
    # Documents that links have joined already need no comparison: most near copies meet here with their whole group.
    apart = ranked.groupBy("pivot", "gram").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first != last")
    ahead = ranked.join(apart, ["pivot", "gram"], "left_semi")
    some = ahead.where(F.col("rank") <= F.col("d") - least + 1).select("pivot", "gram", "doc_id", "d", "size", "held", "component")
    far = ahead.where(~F.col("similar") & (F.col("rank") <= F.col("d") - least_open + 1)).select(
        "pivot", "gram", *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "d", "size", "held", "component")]
    )
    # Enough of both differences must be held by others at all.
    enough = f"(d + other_d) * {b} - (size + other_size) * {a} <= {2 * b} * least(held, other_held)"
    pairs = (
        some.join(far, ["pivot", "gram"])
        .where(f"component != other_component AND {enough}")
        .select("pivot", "doc_id", F.col("other_doc_id").alias("other"))
        .distinct()
    )
    mine = ranked.groupBy("pivot", "doc_id").agg(F.collect_list("gram").alias("grams"), F.first("d").alias("d"), F.first("size").alias("size"))
    theirs = mine.select("pivot", *[F.col(c).alias(n) for c, n in (("doc_id", "other"), ("grams", "other_grams"), ("d", "other_d"), ("size", "other_size"))])
    return (
        pairs.join(mine, ["pivot", "doc_id"])
        .join(theirs, ["pivot", "other"])
        .withColumn("apart", F.col("d") + F.col("other_d") - 2 * F.size(F.array_intersect("grams", "other_grams")))
        .withColumn("sizes", F.col("size") + F.col("other_size"))
        .where(F.col("apart") * b <= F.col("sizes") * a)
        .select(F.col("doc_id").alias("src"), F.col("other").alias("dst"))
    )


def _links(judged: DataFrame) -> DataFrame:
    return judged.where("similar").select(F.col("doc_id").alias("src"), F.col("pivot").alias("dst"))


def _groups(links: DataFrame) -> DataFrame:
    """Each linked document but the first of its group, as ``high``, next to that first one, as ``low``."""
    linked = saved(links.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct(), "links")
    return star_forest(linked)[0]


def near_duplicates(docs: DataFrame, words: int = 5, similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """Group documents whose sets of word n-grams have at least this Jaccard similarity.

    Words are runs of characters other than ASCII white space, with A-Z folded.
    Returns a row per input row: doc_id, n_shingles (the size of its set) and
    component_id, the smallest doc_id that links lead to. A text without words,
    or null, has an empty set, which links nothing. Rows of one doc_id count as
    one document; a row without doc_id is linked with nothing.

    Documents with equal sets are joined by the set's digest. Of the others,
    each is compared with the pivots it meets: the first documents that have a
    fragment in common with it. Overlaps are counted per part of the n-gram
    order and summed per pair. Documents that share a fragment and that no links
    join yet are then compared by what they differ in from one common pivot.
    """
    schema = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    sets = saved(texts.mapInArrow(_sets(words), SETS.format(id=schema)), "sets")
    content = ["size", "content_a", "content_b"]
    known = sets.where("size > 0 AND doc_id IS NOT NULL")
    first = saved(known.groupBy(*content).agg(F.min("doc_id").alias("twin")), "distinct-sets")
    twins = known.join(first, content).where("doc_id != twin")
    fragments = texts.mapInArrow(_fragments(words, similarity), FRAGMENTS.format(id=schema))
    rare = _rare_fragments(fragments, first.select(F.col("twin").alias("doc_id")))
    pairs = saved(_first_meetings(rare), "pairs")
    involved = saved(pairs.select("doc_id").union(pairs.select("pivot")).distinct(), "compared-ids")
    grams = saved(texts.join(sent_if_small(involved), "doc_id").select("doc_id", "text").mapInArrow(_grams(words), GRAMS.format(id=schema)), "grams")
    judged = saved(_judged(_with_pivots(pairs, grams), similarity), "similarities")
    groups = _groups(_links(judged).unionByName(twins.select(F.col("doc_id").alias("src"), F.col("twin").alias("dst"))))
    off = F.concat(F.array_except("grams", "pivot_grams"), F.array_except("pivot_grams", "grams")).alias("off")
    partial = saved(_with_pivots(saved(_open_meetings(rare, judged, groups), "open-pairs"), grams, off), "overlaps")
    again = saved(_judged(partial, similarity), "open-similarities")
    further = _around_pivots(again, partial, groups, similarity).unionByName(_links(again))
    forest = _groups(further.unionByName(groups.select(F.col("high").alias("src"), F.col("low").alias("dst"))))
    return sets.join(forest.withColumnRenamed("high", "doc_id"), "doc_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("low", "doc_id").alias("component_id")
    )
