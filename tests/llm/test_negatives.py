"""Hard negatives against brute force, on vectors made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest

from roadfeed.llm import negatives, queries

SCHEMA = "vec_id long, label int, embedding array<float>, bound string"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors around a few directions, with a label that half of the rows have, ties and unusable rows."""
    draw = np.random.default_rng(4)
    middles = draw.normal(size=(6, 12))
    made = []
    for i in range(900):
        vector = middles[i % 6] * 0.3 + draw.normal(size=12) * draw.choice([0.02, 0.2])
        made.append([i, int(draw.integers(0, 4)) if i % 2 else 0, [float(np.float32(x)) for x in vector], "clash"])
    for i in range(0, 40, 3):
        made[i + 500][2] = made[i][2]
    made[50][2], made[51][1], made[52][2], made[53][2], made[54][2] = None, None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12
    made[100][2], made[150][2], made[200][2] = [0.0] * 12, [-x for x in made[150][2]], []
    return [tuple(row) for row in made]


def brute(rows):
    usable = [row for row in rows if row[1] is not None and row[2] is not None and all(x is not None and np.isfinite(x) for x in row[2])]
    ids, labels = np.array([row[0] for row in usable]), np.array([row[1] for row in usable])
    vectors = np.array([np.floor(256 * np.array(row[2] + [0.0] * (12 - len(row[2])))) for row in usable]).astype(int)
    found = []
    for k in np.flatnonzero(ids % 50 == 0):
        scores = vectors @ vectors[k]
        order = [i for i in np.lexsort((ids, -scores)) if i != k]
        for p in [i for i in order if labels[i] == labels[k]][:5]:
            near = [i for i in order if labels[i] != labels[k] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found += [(ids[k], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(near[:3], 1)]
    return sorted(tuple(map(int, row)) for row in found)


@pytest.mark.parametrize("tile", [(2_000, 10_000), (3, 400)])
def test_mined_negatives(spark, rows, monkeypatch, tile):
    monkeypatch.setattr(negatives, "TILE_ANCHORS", tile[0])
    monkeypatch.setattr(negatives, "TILE_CANDIDATES", tile[1])
    monkeypatch.setattr(negatives, "STEP", 64)
    frame = spark.createDataFrame(rows + rows[:60], SCHEMA)
    found = queries.mined_negatives(frame)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(tuple(row) for row in found.collect()) == brute(rows)


def test_tables_without_rows_or_anchors_give_nothing(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    assert queries.mined_negatives(frame.limit(0)).count() == 0
    assert queries.mined_negatives(frame.where("vec_id % 50 != 0")).count() == 0


def test_no_member_scores_above_the_bound_of_its_cluster():
    draw = np.random.default_rng(5)
    members, others = draw.normal(size=(200, 8)) + 1, draw.normal(size=(300, 8)) * 5
    centres = negatives.centres_of(members, 4)
    norms, angles = negatives._angles(members, centres)
    cluster = angles.argmin(axis=1)
    of = lambda take, values: np.array([take(values[cluster == k]) for k in range(4)])
    bound = negatives._highest_scores(centres, of(np.max, angles.min(axis=1)), of(np.max, norms), of(np.min, norms))
    highest = np.array(bound.func(pa.array(others.tolist(), pa.list_(pa.float64()))).to_pylist())
    assert (members @ others.T <= highest[:, cluster].T).all()
