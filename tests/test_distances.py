"""Joins by distance against brute force, with points made up around the 180° meridian and the poles."""

import math
import random

import pytest

from roadfeed.operators.nearby import nearest, pairs_within

draw = random.Random(3)


def km(a, b):
    across, up = math.radians(b[0] - a[0]) / 2, math.radians(b[1] - a[1]) / 2
    chord = math.sin(up) ** 2 + math.cos(math.radians(a[1])) * math.cos(math.radians(b[1])) * math.sin(across) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(chord)))


def points(n, spread):
    """Points near one another around odd places, and some anywhere."""
    middles = [(180, 0), (-180, 10), (179.95, -70), (30, 90), (-150, 89.95), (12, -90), (0, 0), (100, 45)]
    found = []
    for _ in range(n):
        lon, lat = draw.choice(middles) if draw.random() < 0.9 else (draw.uniform(-180, 180), draw.uniform(-90, 90))
        wide = spread / max(math.cos(math.radians(lat)), 0.01)
        lon, lat = (lon + draw.uniform(-wide, wide) + 180) % 360 - 180, max(-90.0, min(90.0, lat + draw.uniform(-spread, spread)))
        found.append((round(lon, 2), round(lat, 2)))
    return found


@pytest.mark.parametrize("limit", [10, 300])
def test_pairs_within_a_distance(spark, limit):
    left, right = [[(i, i % 2, *place) for i, place in enumerate(points(150, limit / 100))] for _ in range(2)]
    found = pairs_within(
        spark.createDataFrame(left, "a long, k int, lon double, lat double"), spark.createDataFrame(right, "b long, k int, lon double, lat double"), limit, ["k"]
    ).collect()
    expected = {(a[0], b[0]): km(a[2:], b[2:]) for a in left for b in right if a[1] == b[1] and km(a[2:], b[2:]) <= limit}
    assert len(expected) > 50 and len(found) == len(expected)
    assert {(row["a"], row["b"]): pytest.approx(row["distance_km"], abs=1e-6) for row in found} == expected


@pytest.mark.parametrize("n", [1, 7, 400])
def test_nearest_places_however_far(spark, n):
    places, asked = points(n, 3), points(200, 8)
    frame = lambda rows: spark.createDataFrame(rows, "lon double, lat double")
    found = nearest(frame(asked * 2), frame(places * 2)).collect()
    assert len(found) == len(set(asked))
    for row in found:
        point = row["lon"], row["lat"]
        least = min(km(point, place) for place in places)
        assert row["distance_km"] == pytest.approx(least, abs=1e-6)
        assert (row["near_lon"], row["near_lat"]) == min(place for place in places if km(point, place) <= least + 0.001)
    assert nearest(frame(asked), frame(places).limit(0)).count() == 0
