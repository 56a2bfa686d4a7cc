"""Periodic runs: stretches of words that repeat themselves four times or more.

Runs with a period of up to three words show when a text is compared with
itself, shifted. Longer periods are looked for at doubling scales. At each
scale a hash picks positions, and the pick depends only on the next
``2 * scale`` words: a synchronising set. So what is picked in one repetition
of a run is picked in the next one too, and two successive positions with equal
words after them propose their distance as a period. Regions of far smaller
periods, found before, are left out of the picking; the other regions have a
position in every ``scale`` words.

All texts of a slice are searched together, with a unique word between them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from roadfeed.llm.words import Words, mixed, pieces, text_buffers, words_of

#: Repetitions that make a run.
REPEATS = 4
#: Periods found by shifting the text.
SHORT = 3

_NONE = np.uint64(2**64 - 1)
_FACTOR = np.uint64(0xBF58476D1CE4E5B9)


def shifted(words: np.ndarray, period: int, near: np.ndarray | None = None) -> np.ndarray:
    """Rows of (start, end, period): maximal stretches with a period that repeat often enough.

    ``near`` limits the search to stretches around places whose word stands again a period later.
    """
    breaks = np.flatnonzero(words[period:] != words[:-period])
    breaks = np.concatenate([[-1], breaks, [len(words) - period]])
    at = np.arange(1, len(breaks)) if near is None else np.unique(np.searchsorted(breaks, near))
    found = np.column_stack([breaks[at - 1] + 1, breaks[at] + period, np.full(len(at), period)])
    return found[found[:, 1] - found[:, 0] >= REPEATS * period]


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours; width is a power of two."""
    step = 1
    while step < width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return values


def picked(names: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """A synchronising set, from the hashes of all stretches of ``scale`` words and the runs of smaller periods."""
    inside = runs[(runs[:, 2] * REPEATS <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    depth = np.zeros(len(names) + 1, np.int64)
    np.add.at(depth, inside[:, 0], 1)
    np.add.at(depth, inside[:, 1] - scale + 1, -1)
    names = np.where(np.cumsum(depth)[:-1] > 0, _NONE, names)
    lowest = np.minimum(least(names, scale)[:-1], names[scale:])
    return np.flatnonzero((lowest != _NONE) & ((lowest == names[:-scale]) | (lowest == names[scale:])))


def runs_of(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs of up to ``longest`` words, as rows of (start, end, smallest period).

    A run repeats at least REPEATS times, and no neighbouring word continues it.
    """
    found = []
    for period in range(1, min(SHORT, longest // REPEATS) + 1):
        runs = shifted(words, period)
        same = np.ones(len(runs), bool)
        for k in range(1, period):
            same &= words[runs[:, 0]] == words[runs[:, 0] + k]
        found.append(runs[~same] if period > 1 else runs)
    names, scale = words, 1
    while REPEATS * scale <= longest:
        following = mixed(names[:-scale] * _FACTOR + names[scale:])
        if scale > SHORT:
            places = picked(names, scale, np.concatenate(found))
            places = places[np.argsort(following[places], kind="stable")]
            gaps = np.diff(places)
            again = (following[places[1:]] == following[places[:-1]]) & (gaps >= scale) & (gaps < 2 * scale)
            for period in np.unique(gaps[again]).tolist():
                found.append(shifted(words, period, places[:-1][again & (gaps == period)]))
        names, scale = following, 2 * scale
    return np.concatenate([np.zeros((0, 3), np.int64), *found])


def _runs_by_row(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Runs of each row's words, ordered by row, start and period, and the row of each."""
    rows = len(words.first) - 1
    between = mixed(np.arange(1, rows + 1, dtype=np.uint64) * _FACTOR)
    runs = runs_of(np.insert(words.hashes, words.first[1:], between), int(np.diff(words.first).max(initial=0)))
    row = np.searchsorted(words.first[1:] + np.arange(rows), runs[:, 0])
    runs[:, :2] -= row[:, None]
    order = np.lexsort((runs[:, 2], runs[:, 0], row))
    return runs[order], row[order]


def _kept_text(data: np.ndarray, offsets: np.ndarray, words: Words, kept: np.ndarray) -> pa.Array:
    """Each row's kept words, joined by one space."""
    row = words.row()[kept]
    starts, ends = words.starts[kept], words.ends[kept]
    joined = ends[:-1][row[1:] == row[:-1]]
    data = data.copy()
    data[joined] = 32
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    keep = np.cumsum(edges[:-1], dtype=np.int8) > 0
    keep[joined] = True
    places = np.concatenate([[0], np.cumsum(keep)])[offsets]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(places), pa.py_buffer(data[keep])]).cast(pa.string())


def collapsed(least_words: int = 6) -> Callable[[Column], Column]:
    """A column function that finds the runs of a text and keeps the first repetition of each.

    Words are runs of characters other than ASCII white space. The result has
    ``n_words``; ``runs``, each with its first word's number, its length and its
    smallest period in words, for runs of at least ``least_words`` words; and
    ``text``, the words outside the later repetitions, joined by one space. A null
    or blank text has no words and no runs, and its ``text`` is empty.
    """

    @F.arrow_udf("n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string")
    def run(texts: pa.Array) -> pa.Array:
        done = []
        for start, end in pieces(texts):
            data, offsets = text_buffers(texts.slice(start, end - start))
            words = words_of(data, offsets)
            runs, row = _runs_by_row(words)
            long = runs[:, 1] - runs[:, 0] >= least_words
            runs, row = runs[long], row[long]
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 1], -1)
            kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
            numbers = [runs[:, 0] - words.first[row], runs[:, 1] - runs[:, 0], runs[:, 2]]
            entries = pa.StructArray.from_arrays([pa.array(x) for x in numbers], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(end - start + 1)).astype(np.int32)), entries)
            columns = [pa.array(np.diff(words.first)), lists, _kept_text(data, offsets, words, kept)]
            done.append(pa.StructArray.from_arrays(columns, ["n_words", "runs", "text"]))
        return pa.concat_arrays(done)

    return run
