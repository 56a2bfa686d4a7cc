"""Removal of repeated byte strings, found with suffix arrays over parts of all texts.

Every window of a text belongs to the smallest hash among the short grams in
it. Equal windows have equal smallest grams, so all suffixes that start with
the same window reach the same task, as part of a stretch: neighbouring
windows with one smallest gram. There they are sorted into a suffix array, and
a stack scan over the common prefixes of neighbours yields the tree of repeats.

Most grams stand in one document only, and what has them can't repeat. So the
documents' grams are compared first, and only stretches of shared grams move.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadfeed.llm.tables import saved
from roadfeed.llm.words import bytes_of, list_values, mixed, pieces, run_hashes, run_starts, slices, text_buffers

GRAM = 20
# Windows of a stretch at most, so that suffixes stay short in texts like "aaaa".
LONGEST = 64
# Stretches of one gram that a task takes at most; windows of more frequent grams are grouped by Spark.
CROWDED = 20_000


def stretches(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First windows of all stretches, how many windows each has, and its smallest gram."""
    units = bytes_of(data, offsets)
    starts = run_starts(units, window)
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64)
    least, width, grams = run_hashes(units.hashes, GRAM), 1, window - GRAM + 1
    while width < grams:
        step = min(width, grams - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    least = least[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (least[1:] != least[:-1]) | (np.diff(starts) > 1)
    first = np.flatnonzero(new)
    since = np.arange(len(starts)) - np.repeat(first, np.diff(first, append=len(starts)))
    first = np.flatnonzero(since % LONGEST == 0)
    return starts[first], np.diff(first, append=len(starts)), least[first]


def _cut_out(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    ends = np.cumsum(lengths)
    places = np.arange(int(lengths.sum())) + np.repeat(starts - (ends - lengths), lengths)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[places])])


def _gram_rows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each text's grams, once each, with the number of stretches that have them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_buffers(batch.column("text"))
            starts, _, grams = stretches(data, offsets, window)
            row = np.searchsorted(offsets, starts, "right") - 1
            order = np.lexsort((grams, row))
            row, grams = row[order], grams[order]
            first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(grams, prepend=~grams[:1]) != 0))
            times = np.diff(first, append=len(grams))
            columns = [batch.column("doc_id").take(pa.array(row[first])), pa.array(grams[first].view(np.int64)), pa.array(times.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "gram", "times"])

    return run


def _joined(parts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all parts, one after the other, and where each starts."""
    parts = parts.combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(parts.buffers()[1], np.int64)[parts.offset : parts.offset + len(parts) + 1]
    return np.frombuffer(parts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _stretch_rows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stretches whose gram is in their row's list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_buffers(batch.column("text"))
            starts, counts, grams = stretches(data, offsets, window)
            row = np.searchsorted(offsets, starts, "right") - 1
            listed, owner = list_values(batch.column("grams"))
            in_row = lambda grams, rows: grams ^ mixed(rows.astype(np.uint64) + np.uint64(1))
            kept = np.flatnonzero(np.isin(in_row(grams, row), in_row(listed, owner)))
            row, starts = row[kept], starts[kept]
            columns = [
                batch.column("id").take(pa.array(row)),
                pa.array(starts - offsets[row]),
                pa.array(grams[kept].view(np.int64)),
                _cut_out(data, starts, counts[kept] + window - 1),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "gram", "part"])

    return run


def _window_rows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1 << 13):
                rows = pa.Table.from_batches([batch.slice(at, 1 << 13)])
                data, offsets = _joined(rows.column("part"))
                units = bytes_of(data, offsets)
                starts = run_starts(units, window)
                of = np.searchsorted(offsets, starts, "right") - 1
                found = run_hashes(units.hashes, window)[starts]
                places = rows.column("start").to_numpy()[of] + starts - offsets[of]
                columns = [rows.column("id").combine_chunks().take(pa.array(of)), pa.array(places), pa.array(found.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "window"])

    return run


def suffix_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes ``data[start:end]``, and the common prefix of each with the one before it."""
    lengths = ends - starts
    longest = int(lengths.max())
    table = np.zeros((len(starts), longest), np.uint8)
    for at in range(longest):
        inside = lengths > at
        table[inside, at] = data[starts[inside] + at] + 1  # UTF-8 has no byte 255, so 0 is left to mark the end
    order = np.argsort(table.view(f"S{longest}")[:, 0], kind="stable")
    common = np.zeros(len(starts), np.int64)
    for at in range(1, len(order), 1 << 16):
        some = order[at - 1 : at + (1 << 16)]
        differs = table[some[1:]] != table[some[:-1]]
        same = np.where(differs.any(axis=1), differs.argmax(axis=1), longest)
        common[at : at + (1 << 16)] = np.minimum(same, np.minimum(lengths[some[1:]], lengths[some[:-1]]))
    return order, common


def repeat_groups(common: list[int], left: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Maximal repeats of a suffix array as (length, first place, place after the last), the longer ones first.

    ``common`` has the common prefix of each suffix with the one before it,
    ``left`` the byte before each suffix, or a negative number where there is
    none. The intervals of suffixes with a common prefix form a tree, which the
    stack walks. A group whose suffixes all follow the same byte is left out:
    the repeat that starts one byte earlier holds it.
    """
    stack: list[list[int]] = []  # length, first place, byte on the left or -1 where they differ
    for place in range(1, len(common) + 1):
        length = common[place] if place < len(common) else 0
        first, before = place - 1, left[place - 1]
        while stack and stack[-1][0] > length:
            top = stack.pop()
            before = before if before == top[2] else -1
            first = top[1]
            if before < 0:
                yield top[0], first, place
        if length < least:
            stack.clear()
        elif stack and stack[-1][0] == length:
            stack[-1][2] = before if before == stack[-1][2] else -1
        else:
            stack.append([length, first, before])


def later_repeats(
    data: np.ndarray, offsets: np.ndarray, owners: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeats in stretches whose owner comes after another owner: stretch, place in it, and length."""
    counts = np.diff(offsets) - window + 1
    of = np.repeat(np.arange(len(counts)), counts)
    inside = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[of] + inside
    hashes = run_hashes(bytes_of(data, offsets).hashes, window)[starts]
    left = np.where(inside > 0, data[np.maximum(starts - 1, 0)].astype(np.int64), -1)
    # Suffixes can be in a group only if another owner has their window, and not always after the same byte.
    order = np.argsort(hashes)
    runs = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    differ = lambda values: np.minimum.reduceat(values[order], runs) != np.maximum.reduceat(values[order], runs)
    open_left = differ(left) | (np.minimum.reduceat(left[order], runs) < 0)
    kept = order[np.repeat(differ(owners[of]) & open_left, np.diff(runs, append=len(order)))]
    if not len(kept):
        return kept, kept, kept
    order, common = suffix_array(data, starts[kept], offsets[of[kept] + 1])
    kept = kept[order]
    owner, length = owners[of[kept]], np.zeros(len(kept), np.int64)
    for size, first, after in repeat_groups(common.tolist(), left[kept].tolist(), window):
        own = owner[first:after]
        length[first:after] = np.maximum(length[first:after], np.where(own > own.min(), size, 0))
    hit = length > 0
    return of[kept[hit]], inside[kept[hit]], length[hit]


def _whole_grams(batches: Iterator[pa.RecordBatch], most_bytes: int = 1 << 21) -> Iterator[pa.Table]:
    """Rows sorted by gram in tables of about ``most_bytes``, without splitting a gram's rows."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        grams = batch.column("gram").to_numpy()
        others = np.flatnonzero(grams != grams[-1])
        last = int(others[-1]) + 1 if len(others) else 0
        if size > most_bytes and (last or held[-1].column("gram")[-1].as_py() != grams[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held, size, batch = [], 0, batch.slice(last)
        held.append(batch)
        size += batch.column("part").nbytes
    if held:
        yield pa.Table.from_batches(held)


def _repeat_rows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_grams(batches):
            ids, (data, offsets) = rows.column("id").combine_chunks(), _joined(rows.column("part"))
            names = ids.field("doc_id").dictionary_encode()
            ranks = np.argsort(pc.array_sort_indices(names.dictionary).to_numpy())
            owners = ranks[names.indices.to_numpy()]
            of, inside, length = later_repeats(data, offsets, owners, window)
            starts = rows.column("start").to_numpy()[of] + inside
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(of)), pa.array(starts), pa.array(length)], ["id", "start", "length"])

    return run


def _without(text: str, repeats: Column) -> Column:
    @F.arrow_udf("n_bytes bigint, n_removed bigint, n_spans bigint, text binary")
    def run(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        done = []
        for start, end in pieces(texts):
            some, lists = texts.slice(start, end - start), repeats.slice(start, end - start)
            data, offsets = text_buffers(some)
            spans = lists.flatten()
            row = np.repeat(np.arange(len(some)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            first = offsets[row] + spans.field("start").to_numpy(zero_copy_only=False).astype(np.int64)
            after = first + spans.field("length").to_numpy(zero_copy_only=False).astype(np.int64)
            n = len(data) + 1
            gone = np.cumsum(np.bincount(first, minlength=n) - np.bincount(after, minlength=n))[:-1] > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            edges = offsets[:-1][offsets[:-1] < len(data)]
            opens[edges] = gone[edges]
            removed, n_spans = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, opens))
            kept = offsets - removed
            rest = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(some), [None, pa.py_buffer(kept), pa.py_buffer(data[~gone])])
            columns = [*[pa.array(np.diff(x)) for x in (offsets, removed, n_spans)], rest.cast(pa.binary())]
            done.append(pa.StructArray.from_arrays(columns, ["n_bytes", "n_removed", "n_spans", "text"]))
        return pa.concat_arrays(done)

    return run(text, repeats)


def without_repeats(docs: DataFrame, window: int = 50, crowded: int = CROWDED) -> DataFrame:
    """Cut every byte covered by ``window`` bytes that also start in a document with a smaller doc_id.

    Texts are taken as UTF-8; repeats are judged on the input, not on what is
    left. Returns a row per input row: ``row`` with the input's columns and
    ``cut`` with n_bytes, n_removed, n_spans (runs of removed bytes) and the
    remaining bytes as ``text``, which may end within a character. A null text
    counts as empty. Rows of one doc_id don't cut each other; a row without
    doc_id is left whole and cuts nothing.

    Copies of a whole text go first. Suffix arrays then take all shared grams with
    at most ``crowded`` stretches. The windows of more frequent grams are grouped
    by hash instead, so that no task has to hold them all.
    """
    schema = docs.schema["doc_id"].dataType.simpleString()
    id_type = f"id struct<doc_id: {schema}, text_id: int>"
    key = F.struct("doc_id", F.hash("text").alias("text_id"))  # tells rows of one doc_id apart
    own = docs.where("doc_id IS NOT NULL").where(F.octet_length("text") >= window)
    own = own.select("doc_id", key.alias("id"), "text")
    bigint = lambda value: F.lit(value).cast("bigint")

    sizes = own.select("doc_id", "id", F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest"), F.octet_length("text").cast("bigint").alias("length"))
    copied = sizes.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = saved(sizes.join(copied, "digest").where("doc_id > first").select("id", bigint(0).alias("start"), "length"), "copies")

    # A gram has at most one slim row per text here, and none of its texts.
    grams = own.select("doc_id", "text").mapInArrow(_gram_rows(window), f"doc_id {schema}, gram bigint, times int")
    same = Window.partitionBy("gram")
    held = grams.select("doc_id", "gram", F.count("*").over(same).alias("texts"), F.sum("times").over(same).alias("times")).where("texts > 1")
    some = lambda condition: F.collect_list(F.when(condition, F.col("gram")))
    lists = held.groupBy("doc_id").agg(some(F.col("times") <= crowded).alias("grams"), some(F.col("times") > crowded).alias("frequent"))
    known = copies.groupBy("id.doc_id").agg(F.collect_list("id.text_id").alias("copies"))
    lists = saved(lists.join(known, "doc_id", "left"), "shared-grams")

    listed = own.join(lists, "doc_id").where("copies IS NULL OR NOT array_contains(copies, id.text_id)").select("id", "text", "grams", "frequent")
    stretch = f"{id_type}, start bigint, gram bigint, part binary"
    parts = listed.drop("frequent").mapInArrow(_stretch_rows(window), stretch)
    repeats = parts.repartition("gram").sortWithinPartitions("gram").mapInArrow(_repeat_rows(window), f"{id_type}, start bigint, length bigint")
    repeats = saved(repeats, "repeats")

    crowd = listed.where(F.size("frequent") > 0).select("id", "text", F.col("frequent").alias("grams"))
    crowd = saved(crowd.mapInArrow(_stretch_rows(window), stretch).drop("gram"), "frequent-stretches")
    # Most frequent stretches are equal, so only the first of each has to be compared window by window.
    crowd = crowd.join(crowd.groupBy("part").agg(F.min("id.doc_id").alias("first")), "part")
    equal = crowd.where("id.doc_id > first").select("id", "start", F.octet_length("part").cast("bigint").alias("length"))
    windows = crowd.where("id.doc_id = first").select("id", "start", "part").mapInArrow(_window_rows(window), f"{id_type}, start bigint, window bigint")
    firsts = windows.groupBy("window").agg(F.min("id.doc_id").alias("first"), F.max("id.doc_id").alias("last")).where("first < last")
    again = windows.join(firsts, "window").where("id.doc_id > first").select("id", "start", bigint(window).alias("length"))
    spans = repeats.unionByName(again).unionByName(equal).unionByName(copies).groupBy("id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("id"))
    return rows.join(spans, "id", "left").select("row", _without("row.text", F.col("spans")).alias("cut"))
