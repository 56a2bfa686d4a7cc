"""Removal of long passages that an earlier document already has.

Two documents that share a passage of ``window`` words share an anchor: a
shorter run of words that starts, in both, at a position whose remainder by
PERIOD is in COVER. COVER is a difference cover: whatever the two offsets,
some step within a period puts both on it. So only a fifth of all positions
are hashed and compared; whole windows are compared only around anchors that
two documents have.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfeed.llm.tables import saved
from roadfeed.llm.words import (
    Words,
    list_values,
    mixed,
    pieces,
    run_hashes,
    run_starts,
    slices,
    spread,
    text_buffers,
    words_of,
)

PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)


def anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Words at which anchors start, and their hashes."""
    length = window - PERIOD + 1
    starts = run_starts(words, length)
    place = (starts - np.repeat(words.first[:-1], np.diff(words.first))[starts]) % PERIOD
    starts = starts[np.isin(place, COVER)]
    return starts, run_hashes(words.hashes, length)[starts]


def _anchor_rows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(*text_buffers(batch.column("text")))
            starts, hashes = anchors(words, window)
            ids = batch.column("doc_id").take(pa.array(words.row()[starts]))
            yield pa.RecordBatch.from_arrays([ids, pa.array(hashes.view(np.int64))], ["doc_id", "anchor"])

    return run


def _window_rows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hashes of the windows around a row's shared anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row")
            texts, ids, shared = rows.field("text"), rows.field("doc_id"), batch.column("anchors")
            for start, end in pieces(texts):
                words = words_of(*text_buffers(texts.slice(start, end - start)))
                starts, hashes = anchors(words, window)
                starts = starts[np.isin(hashes, list_values(shared.slice(start, end - start))[0])]
                # A window holds the anchor if it starts up to PERIOD - 1 words before it.
                near = spread(starts, PERIOD, len(words.hashes) + PERIOD)[PERIOD - 1 :]
                whole = run_starts(words, window)
                whole = whole[near[whole]]
                found = run_hashes(words.hashes, window)[whole]
                columns = [ids.take(pa.array(start + words.row()[whole])), pa.array(found.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "window"])

    return run


def _cut(window: int) -> Callable[[Column, Column], Column]:
    @F.arrow_udf("n_words bigint, n_removed bigint, n_spans bigint, text string")
    def run(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        done = []
        for start, end in pieces(texts):
            some = texts.slice(start, end - start)
            data, offsets = text_buffers(some)
            words = words_of(data, offsets)
            removed = np.zeros(len(words.hashes), bool)
            values, rows = list_values(repeated.slice(start, end - start))
            if len(values):
                starts = run_starts(words, window)
                found = run_hashes(words.hashes, window)[starts]
                # The list holds for its own row alone, so the row is part of what is compared.
                hit = np.isin(found ^ mixed(words.row()[starts].astype(np.uint64)), values ^ mixed(rows.astype(np.uint64)))
                removed = spread(starts[hit], window, len(removed))
            opens = removed.copy()
            opens[1:] &= ~removed[:-1] | (np.diff(words.row()) > 0)
            before, spans = (np.concatenate([[0], np.cumsum(x)])[words.first] for x in (removed, opens))
            some = some.cast(pa.string())
            if removed.any():
                # A removed word takes the white space behind it along, up to the next word or the end of its text.
                until = np.minimum(np.append(words.starts[1:], len(data)), offsets[words.row() + 1])
                gone = np.zeros(len(data) + 1, np.int8)
                np.add.at(gone, words.starts[removed], 1)
                np.add.at(gone, until[removed], -1)
                keep = np.cumsum(gone, dtype=np.int8)[:-1] == 0
                places = np.concatenate([[0], np.cumsum(keep)])[offsets]
                cut = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(some), [None, pa.py_buffer(places), pa.py_buffer(data[keep])]).cast(pa.string())
                some = pc.if_else(some.is_valid(), cut, some)
            counts = [pa.array(np.diff(x)) for x in (words.first, before, spans)]
            done.append(pa.StructArray.from_arrays([*counts, some], ["n_words", "n_removed", "n_spans", "text"]))
        return pa.concat_arrays(done)

    return run


def without_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut every word covered by ``window`` words that also start in a document with a smaller doc_id.

    Words are runs of characters other than ASCII white space, compared as they
    are; passages are judged on the input, not on what is left. Returns a row
    per input row: ``row`` with the input's columns and ``cut`` with n_words,
    n_removed, n_spans (runs of removed words) and the remaining text. A text that loses nothing stays as it is,
    null included. Rows of one doc_id don't cut each other; a row without
    doc_id is left whole and cuts nothing.
    """
    key = F.struct(F.col("row.doc_id"))
    rows = docs.select(F.struct("*").alias("row")).withColumn("key", key)
    own = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    schema = docs.schema["doc_id"].dataType.simpleString()
    found = own.mapInArrow(_anchor_rows(window), f"doc_id {schema}, anchor bigint")
    shared = saved(
        found.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("anchor"),
        "shared-anchors",
    )
    hits = saved(found.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")), "anchors")
    near = (
        rows.join(hits.select(F.struct("doc_id").alias("key"), "anchors"), "key")
        .select("row", "anchors")
        .mapInArrow(_window_rows(window), f"doc_id {schema}, window bigint")
    )
    firsts = near.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeated = near.join(firsts, "window").where("doc_id > first").groupBy("doc_id").agg(F.collect_set("window").alias("windows"))
    return rows.join(repeated.select(F.struct("doc_id").alias("key"), "windows"), "key", "left").select(
        "row", _cut(window)("row.text", "windows").alias("cut")
    )
