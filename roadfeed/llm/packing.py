"""Packing of tokenised documents into as few training sequences as possible.

Only a histogram of piece lengths, with at most as many rows as a sequence has
tokens, reaches the driver. There a linear program chooses patterns, the sets
of lengths that fill a sequence: multiplicative weights raise the price of
lengths that are still badly covered, and a knapsack over one sequence finds
the most valuable pattern. The shares are rounded down to whole sequences, and
what is left is packed by best fit. Spark then gives each piece its place.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadfeed.llm.tables import saved
from roadfeed.llm.words import slices

#: Patterns that the linear program may combine.
ROUNDS = 400


#: How a byte-level vocabulary cuts text into words before it merges bytes. Nothing is given back once matched, so long runs cost no more.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@functools.cache
def byte_encoding(definition: str) -> tiktoken.Encoding:
    """An encoder for a byte-level vocabulary file of the ``tokenizers`` library, with the same ids and far faster.

    The file writes each byte as a printable character: itself where it is one, else the next free one from 256 on.
    """
    parts = json.loads(definition)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = dict(zip(map(chr, [*printable, *range(256, 256 + len(others))]), [*printable, *others]))
    special = {token["content"]: token["id"] for token in parts["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in parts["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def _cut(definition: str, end: int, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(definition)
        for batch in slices(batches, "text"):
            rows, piece, start, length, ids = [], [], [], [], []
            last = np.array([end], np.uint32).tobytes()
            for row, text in enumerate(batch.column("text")):
                # A special token's name in a text is that token, as in the library.
                tokens = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all").tobytes() + last
                n = len(tokens) // 4
                first = (n - 1) % most + 1
                for at, begin in enumerate([0, *range(first, n, most)]):
                    until = first + at * most
                    rows.append(row)
                    piece.append(at)
                    start.append(begin)
                    length.append(until - begin)
                    ids.append(tokens[4 * begin : 4 * until])
            columns = [batch.column("doc_id").take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(ids)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return run


def token_pieces(docs: DataFrame, definition: str, end: int = 2, most: int = 1024) -> DataFrame:
    """Each document's token ids, followed by the id ``end``, in pieces of at most ``most``.

    A longer document is cut into full pieces; only its first may be shorter. A
    null text is empty: its one piece is the end alone. ``ids`` holds unsigned
    little-endian 32-bit numbers, ``start`` the document's tokens before the piece.
    """
    schema = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _cut(definition, end, most), f"doc_id {schema}, piece int, start bigint, length bigint, ids binary"
    )


class Pattern(NamedTuple):
    """How many pieces of each length stand in each of ``times`` sequences."""

    times: int
    lengths: np.ndarray
    copies: np.ndarray


def most_valuable(lengths: np.ndarray, values: np.ndarray, space: int) -> np.ndarray:
    """Copies of each length that fit the space and are worth most: an unbounded knapsack."""
    best, choice = np.zeros(space + 1), np.full(space + 1, -1)
    for room in range(int(lengths[0]), space + 1):
        fitting = np.searchsorted(lengths, room, "right")
        worth = best[room - lengths[:fitting]] + values[:fitting]
        choice[room] = worth.argmax()
        best[room] = worth[choice[room]]
    copies = np.zeros(len(lengths), np.int64)
    while space >= lengths[0]:
        copies[choice[space]] += 1
        space -= lengths[choice[space]]
    return copies


def _fill(lengths: np.ndarray, left: np.ndarray, space: int) -> np.ndarray:
    """The largest pieces left that fit, one after the other."""
    copies = np.zeros(len(lengths), np.int64)
    for i in np.flatnonzero(left)[::-1]:
        copies[i] = min(left[i], space // lengths[i])
        space -= copies[i] * lengths[i]
    return copies


def plan(lengths: np.ndarray, counts: np.ndarray, space: int, rounds: int = ROUNDS) -> list[Pattern]:
    """Patterns that hold each length (ascending) as often as it occurs."""
    left, patterns = counts.astype(np.int64).copy(), []

    def use(copies: np.ndarray, times: int) -> None:
        some = copies > 0
        times = min(times, int((left[some] // copies[some]).min()))
        if times > 0:
            left[some] -= copies[some] * times
            patterns.append(Pattern(times, lengths[some], copies[some]))

    if not len(lengths):
        return []
    covered, chosen = np.zeros(len(lengths)), {}
    for _ in range(rounds):
        share = covered / counts
        copies = most_valuable(lengths, np.exp(-(share - share.min()) * len(lengths) / max(share.max(), 1e-12)) / counts + lengths * 1e-12, space)
        chosen[copies.tobytes()] = chosen.get(copies.tobytes(), 0) + 1
        covered += copies
    scale = (lengths @ counts) / (lengths @ covered)
    for copies, times in sorted(chosen.items(), key=lambda x: -x[1]):
        use(np.frombuffer(copies, np.int64), int(times * scale))
    while left.any():
        use(_fill(lengths, left, space), int(left.max()))
    return patterns


def _places(patterns: list[Pattern]) -> Callable[[Column, Column], Column]:
    """A column function from a piece's length and its number among those of this length to its place."""
    rows, sequence = [], 0
    for times, lengths, copies in patterns:
        offset = 0
        for length in np.repeat(lengths, copies).tolist():
            rows.append((length, times, sequence, offset))
            offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    before = np.cumsum(table[:, 1]) - table[:, 1]
    lengths, firsts = np.unique(table[:, 0], return_index=True)

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def run(length: pa.Array, number: pa.Array) -> pa.Array:
        at = before[firsts[np.searchsorted(lengths, length.to_numpy())]] + number.to_numpy()
        row = np.searchsorted(before, at, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(table[row, 2] + at - before[row]), pa.array(table[row, 3])], ["sequence_id", "offset"]
        )

    return run


def packed(items: DataFrame, most: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``most``.

    The rows of a sequence follow each other without gaps and hold at most
    ``most`` tokens. Rows are numbered within many small groups of each length,
    so that a frequent length doesn't meet in one task.
    """
    spark = items.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    items = saved(items.select(F.struct("*").alias("item"), "length", (F.monotonically_increasing_id() % groups).alias("part")), "pieces")
    counts = saved(items.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    histogram = counts.groupBy("length").agg(F.sum("n").alias("n")).orderBy("length").collect()
    patterns = plan(np.array([row["length"] for row in histogram], np.int64), np.array([row["n"] for row in histogram], np.int64), most)
    before = counts.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    numbered = items.withColumn("number", F.row_number().over(Window.partitionBy("length", "part").orderBy(F.lit(0))) - 1)
    placed = numbered.join(before, ["length", "part"]).withColumn("place", _places(patterns)("length", F.col("before") + F.col("number")))
    return placed.select("item.*", "place.sequence_id", "place.offset")
