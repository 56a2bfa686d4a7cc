"""Toxicity by a chain of linear classifiers over the words of a text.

The chain predicts the labels one after the other; each model also sees the
probabilities that the earlier ones gave. For training, these come from models
fitted on other folds, so a later model learns from predictions as uncertain
as those it will meet.

The features are the distinct words of a text, hashed: one insult counts the
same in a short and in a long text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfeed.llm.words import pieces, slices, text_buffers, words_of

BITS = 18
FOLDS = 3
LEAST_DOCUMENTS = 10
LEAST_DEVIATION = 5
#: Texts at least this likely to be toxic are rejected.
REJECTED_FROM = 0.3


def features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words of each row, and the row of each."""
    words = words_of(*text_buffers(text), lower=True, letters=True)
    found = np.unique((words.row() << BITS) | (words.hashes >> np.uint64(64 - BITS)).astype(np.int64))
    return found & ((1 << BITS) - 1), found >> BITS


class Linear(NamedTuple):
    """Weights of the words, of the earlier labels' probabilities, and the constant."""

    words: np.ndarray
    earlier: np.ndarray
    constant: float

    def probability(self, words: np.ndarray, rows: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        total = np.bincount(rows, self.words[words], len(earlier)) + earlier @ self.earlier + self.constant
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def telling(words: np.ndarray, rows: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Words whose share of positive texts is LEAST_DEVIATION standard deviations off the average."""
    held = np.bincount(words, minlength=1 << BITS)
    positive = np.bincount(words, label[rows], 1 << BITS)
    share = label.mean()
    deviation = np.abs(positive - share * held) / np.sqrt(np.maximum(held * share * (1 - share), 1e-9))
    return (held >= LEAST_DOCUMENTS) & (deviation >= LEAST_DEVIATION)


def fit(words: np.ndarray, rows: np.ndarray, earlier: np.ndarray, label: np.ndarray, rounds: int = 200, rate: float = 0.2) -> Linear:
    """Logistic regression over the telling words, with a step size per weight."""
    used = telling(words, rows, label)[words]
    words, rows = words[used], rows[used]
    share = (label.sum() + 1) / (len(label) + 2)
    weights, other = np.zeros(1 << BITS), np.append(np.zeros(earlier.shape[1]), np.log(share / (1 - share)))
    seen, other_seen = np.full(1 << BITS, 1e-12), np.full(len(other), 1e-12)
    for _ in range(rounds):
        off = Linear(weights, other[:-1], other[-1]).probability(words, rows, earlier) - label
        slope = np.bincount(words, off[rows], 1 << BITS) / len(label)
        seen += slope**2
        weights -= rate * slope / np.sqrt(seen)
        slope = np.append(earlier.T @ off, off.sum()) / len(label)
        other_seen += slope**2
        other -= rate * slope / np.sqrt(other_seen)
    return Linear(weights.astype(np.float32), other[:-1], float(other[-1]))


def fit_chain(words: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> list[Linear]:
    """A model per column of 0/1 ``labels``, in their order."""
    n, chain, fold = len(labels), [], np.arange(len(labels)) % FOLDS
    earlier = np.zeros((n, 0))
    for label in labels.T:
        chain.append(fit(words, rows, earlier, label))
        unseen = np.zeros(n)
        for k in range(FOLDS if len(chain) < labels.shape[1] else 0):
            place = np.cumsum(fold != k) - 1
            use = fold[rows] != k
            model = fit(words[use], place[rows[use]], earlier[fold != k], label[fold != k])
            unseen[fold == k] = model.probability(words, rows, earlier)[fold == k]
        earlier = np.column_stack([earlier, unseen])
    return chain


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words, rows = features(batch.column("text"))
        places = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(places), pa.array(words.astype(np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column("labels"), lists], ["labels", "words"])


def train(docs: DataFrame, labels: DataFrame, columns: list[str], most_documents: int = 8_000) -> list[Linear]:
    """Fit the chain on at most ``most_documents`` labelled documents, picked by a hash of doc_id.

    ``labels`` has a doc_id and a 0/1 column per label; rows with a null label are
    left out. Only the sample's hashed words reach the driver. Without labelled
    documents every probability is one half.
    """
    known = labels.dropna(subset=["doc_id", *columns]).select("doc_id", F.array(*[F.col(c).cast("double") for c in columns]).alias("labels"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("labels", "text")
    found = sample.mapInArrow(_feature_rows, "labels array<double>, words array<int>").toArrow().combine_chunks()
    if not found.num_rows:
        return [Linear(np.zeros(1 << BITS, np.float32), np.zeros(i), 0.0) for i in range(len(columns))]
    lists = found.column("words").combine_chunks()
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    given = found.column("labels").combine_chunks().flatten().to_numpy().reshape(-1, len(columns))
    return fit_chain(lists.flatten().to_numpy(), rows, given)


def probabilities(chain: list[Linear]) -> Callable[[Column], Column]:
    """A column function from text to the probability of each label, in the chain's order."""

    @F.arrow_udf("array<double>")
    def run(text: pa.Array) -> pa.Array:
        found = [np.zeros((0, len(chain)))]
        for start, end in pieces(text):
            words, rows = features(text.slice(start, end - start))
            earlier = np.zeros((end - start, 0))
            for model in chain:
                earlier = np.column_stack([earlier, model.probability(words, rows, earlier)])
            found.append(earlier)
        values = np.concatenate(found)
        return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, len(chain), dtype=np.int32)), pa.array(values.ravel()))

    return run
