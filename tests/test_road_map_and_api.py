"""Affected road length against clipping by hand, and the API read as a table, on made-up lines and answers."""

import collections
import json
import math
import random

import pytest

from roadfeed.plans.api_table import active_incident_counts, register_incident_api
from roadfeed.plans.road_map import affected_road_map, km_by_cell
from tests.test_distances import km


def by_clipping(line):
    """Each cell around a step takes the part of it between the cell's borders."""
    found = collections.Counter()
    points = [p for p in line if len(p) > 1 and None not in p[:2]]
    for a, b in zip(points, points[1:]):
        length = km(a, b)
        b = (b[0] - 360 * round((b[0] - a[0]) / 360), b[1])
        sides = [range(round(min(a[k], b[k]) * 100) - 1, round(max(a[k], b[k]) * 100) + 2) for k in (0, 1)]
        for x in sides[0]:
            for y in sides[1]:
                low, high = 0.0, 1.0
                for cell, start, end in ((x, a[0] * 100, b[0] * 100), (y, a[1] * 100, b[1] * 100)):
                    if start == end:
                        low, high = (low, high) if cell - 0.5 <= start < cell + 0.5 else (1.0, 0.0)
                    else:
                        ends = sorted(((cell - 0.5 - start) / (end - start), (cell + 0.5 - start) / (end - start)))
                        low, high = max(low, ends[0]), min(high, ends[1])
                if high > low:
                    found[(x + 17999) % 36000 - 17999, y] += (high - low) * length
    return found


def test_kilometres_in_each_cell(spark):
    draw = random.Random(5)
    lines = [[[1.001, 2.002]], [], None, [[1.0], [None, 2.0], [3.003, 4.004]], [[179.983, 1.001], [-179.972, 1.037]], [[7.001, 8.001]] * 3]
    for _ in range(60):
        lon, lat = draw.uniform(-180, 180), draw.uniform(-80, 80)
        lines.append([[lon + draw.uniform(-0.1, 0.1), lat + draw.uniform(-0.1, 0.1)] for _ in range(draw.randrange(2, 6))])
    lines.append([[10.001, 20.003], [10.001, 20.049], [10.001], [10.058, 20.049]])
    expected = sum((by_clipping(line or []) for line in lines), collections.Counter())
    found = {(round(row["lon"] * 100), round(row["lat"] * 100)): row["km"] for row in km_by_cell(spark.createDataFrame([(line,) for line in lines], "vertices array<array<double>>")).collect()}
    tiny = lambda cells: {cell: length for cell, length in cells.items() if length > 1e-6}
    assert tiny(found) == pytest.approx(tiny(expected), abs=1e-7) and (18000, 101) in found


def test_the_course_reported_last_counts_once_a_day(spark):
    schema = "response_id long, snapshot_date string, server string, status long, fetched_at long, body string"
    body = lambda *rows: json.dumps({"incidents": [{"properties": {"id": i}, "geometry": {"coordinates": line}} for i, line in rows]})
    line = lambda end: [[1.0, 0.0], [end, 0.0]]
    rows = [
        (1, "a", "EU", 200, 5, body(("x", line(1.004)), (None, line(1.004)))), (2, "a", "EU", 200, 6, body(("x", line(1.001)), ("x", line(1.002)))),
        (3, "b", "EU", 200, 1, body(("x", line(1.003)), ("point", [1.0, 0.0]))), (4, "b", "EU", 429, 9, body(("x", line(1.004)))), (5, "b", "EU", 200, 9, "{"),
    ]
    found = affected_road_map(spark.createDataFrame(rows * 2, schema)).collect()
    assert [(row["lon"], row["lat"]) for row in found] == [(1.0, 0.0)]
    assert found[0]["km_days"] == pytest.approx(math.radians(0.005) * 6371)


def test_the_api_is_asked_for_the_wanted_tiles_only(spark, tmp_path):
    asked = str(tmp_path / "asked")
    listed = json.dumps({"incidents": [{}, {}]})
    answers = {"a": [(200, listed)], "b": [(429, None), (None, None), (200, "{}")], "c": [(429, None)] * 9, "d": [(500, None)], "e": []}

    def send(request):
        tile = request["row"]["tile_id"]
        with open(asked, "a") as log:
            log.write(tile)
        with open(asked) as log:
            number = log.read().count(tile)
        status, body = (answers[tile][number - 1 : number] or [(None, None)])[0]
        if status is None:
            raise ConnectionError("made up")
        return status, body

    tiles = spark.createDataFrame([(tile, "1,2,3,4") for tile in answers], "tile_id string, request_bbox string")
    register_incident_api(spark, tiles, send, sleep=lambda seconds: None)
    table = lambda names: spark.read.format("incident_api").option("tiles", names).load()
    assert table("a").rdd.getNumPartitions() == 5
    both = active_incident_counts(table("a, b, x")).collect()
    assert sorted(tuple(row) for row in both) == [("a", 1, 200, 2, 0), ("b", 3, 200, None, 10)]
    assert sorted(open(asked).read()) == ["a", "b", "b", "b"]
    rest = active_incident_counts(table("c").unionByName(table("d,e"))).collect()
    assert sorted(tuple(row) for row in rest) == [("c", 5, 429, None, 25), ("d", 1, 500, None, 0), ("e", 5, None, None, 25)]
