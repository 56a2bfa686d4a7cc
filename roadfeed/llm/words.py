"""Words of whole columns of text, found and hashed with numpy on Arrow's own buffers.

A word is a run of bytes other than ASCII white space, or other than any ASCII
character but letters and digits. Every word gets a 64-bit hash of its bytes; runs of words get one from the hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_NOT_LETTER = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# A random value per byte.
_VALUE = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def text_buffers(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column and each row's offset in them; a null row is empty."""
    if isinstance(text, pa.ChunkedArray):
        text = text.combine_chunks()
    text = text.fill_null("").cast(pa.large_string())
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """Words of all rows, in order. ``first[r]`` is the number of words before row r."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = False, letters: bool = False) -> Words:
    """Find and hash the words of each row; ``lower`` folds A-Z, ``letters`` leaves out ASCII punctuation."""
    if lower:
        data = _LOWER[data]
    between = (_NOT_LETTER if letters else _WHITE)[data]
    solid = ~between
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], solid[:-1]]) if len(solid) else solid
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.concatenate([solid[1:], [False]]) if len(solid) else solid
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    if not len(starts):
        return Words(starts, ends, np.zeros(len(offsets), np.int64), np.zeros(0, np.uint64))
    at = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    between = between[starts[0] :]
    at[between] = 0
    values = _VALUE[data[starts[0] :]] * powers(int((ends - starts).max()))[at]
    values[between] = 0
    hashes = np.add.reduceat(values, starts - starts[0])
    return Words(starts, ends, np.searchsorted(starts, offsets), mixed(hashes))


def bytes_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Every byte as a word of its own."""
    places = np.arange(len(data))
    return Words(places, places + 1, offsets, _VALUE[data])


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` neighbours: equal runs have equal hashes wherever they stand."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(len(hashes)))])
    return mixed((sums[length:] - sums[:-length]) * powers(n, _INVERSE))


def run_starts(words: Words, length: int) -> np.ndarray:
    """Words at which a run of ``length`` words of one row starts."""
    lasts = np.repeat(words.first[1:], np.diff(words.first))
    return np.flatnonzero(np.arange(len(lasts)) + length <= lasts)


def pieces(text: pa.Array, most_bytes: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``most_bytes`` of text each, but always whole rows."""
    if not len(text):
        return
    sizes = np.diff(text_buffers(text)[1])
    groups = (np.cumsum(sizes) - sizes) // most_bytes
    cuts = np.flatnonzero(np.diff(groups, prepend=-1, append=groups[-1] + 1))
    yield from zip(cuts[:-1].tolist(), cuts[1:].tolist())


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Batches cut to a bounded amount of text, so that numpy's working arrays stay small."""
    for batch in batches:
        for start, end in pieces(batch.column(text)):
            yield batch.slice(start, end - start)


def list_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a column of 64-bit integer lists, and the row of each; a null list is empty."""
    values = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return values, np.repeat(np.arange(len(lists)), counts)


def spread(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n places lie within ``length`` places from one of the starts."""
    change = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(np.minimum(starts + length, n), minlength=n + 1)[: n + 1]
    return np.cumsum(change)[:n] > 0
