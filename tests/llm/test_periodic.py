"""Periodic runs against brute force, on texts made up for the tests."""

import hashlib
import random
import re
from fractions import Fraction

import numpy as np

from roadfeed.llm import periodic, queries
from roadfeed.llm.words import mixed

SCHEMA = "doc_id long, text string, runs string"


def brute_runs(words):
    """Start, length and smallest period of each run of at least four repetitions."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            smaller = any(run[q:] == run[:-q] for q in range(1, period))
            if len(run) >= 4 * period and not smaller:
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found)


def repetitive(draw, length):
    words = [draw.randrange(3)]
    while len(words) < length:
        if draw.random() < 0.4:
            words += [draw.randrange(3) for _ in range(draw.randrange(1, 8))]
        else:
            words += words[-draw.randrange(1, 70) :] * draw.randrange(1, 9)
    return words[:length]


def test_runs_of_every_period_are_found():
    draw = random.Random(5)
    for _ in range(400):
        words = repetitive(draw, draw.choice([1, 5, 40, 150, 400]))
        runs = periodic.runs_of(mixed(np.array(words, np.uint64) + np.uint64(9)), len(words)).tolist()
        assert sorted((start, end - start, period) for start, end, period in runs) == brute_runs(words)


def test_digests_of_runs_and_of_the_text_without_repetitions(spark):
    draw = random.Random(6)
    names = ["ab", "b", "Über"]
    texts = [None, "", " \n\t", "one", "x " * 5, "x\t" * 6, "a b a b a b a", "a b " * 4, " ".join(str(i % 3000) for i in range(13_000))]
    texts += ["  ".join(names[word] for word in repetitive(draw, 300)) for _ in range(60)]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(0, "a b " * 4, "clash")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = queries.periodic_runs(docs)
    assert found.columns[:8] == ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]
    expected = []
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [run for run in brute_runs(words) if run[1] >= 6] if len(words) < 1000 else [(0, 13_000, 3000)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        top = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=(None,) * 3)
        digests = "".join(f"{a},{b},{c}\n" for a, b, c in runs), " ".join(word for k, word in enumerate(words) if k not in gone)
        times = top[1] and 1000 * top[1] // top[2]
        expected.append((i, len(runs), *top, times, *(hashlib.sha256(text.encode()).hexdigest() for text in digests)))
    assert sorted(map(str, expected)) == sorted(str(tuple(row)[:8]) for row in found.collect())
    assert queries.periodic_runs(docs.limit(0)).count() == 0
