"""Stored histories that grow by a day, and incidents restored after failed requests, on rows made up for the tests."""

import datetime as dt
import json
import random

import pytest

from roadfeed.plans.history import IncidentHistory
from roadfeed.plans.repairs import fill_missed_snapshots
from roadfeed.schemas import INCIDENTS_DATA, TILE_RESPONSES
from tests.compare import same_rows, spark_rows


def day(n):
    return dt.date(2025, 3, n)


def test_a_history_that_grows_equals_one_built_anew(spark, tmp_path):
    draw = random.Random(2)
    blank = dict.fromkeys(INCIDENTS_DATA.fieldNames())
    rows = []
    for n in (1, 2, 3, 5, 8, 9):
        some = [] if n == 5 else [f"i{draw.randrange(12)}" for _ in range(20)]
        ends = ["2025-04-01T00:00:00Z", "not a time", None]
        rows += [blank | {"id": i, "iconCategory": draw.choice([1, None]), "magnitudeOfDelay": 2, "endTime": draw.choice(ends), "snapshot_date": day(n)} for i in [*some, None]]
    table = lambda dates: spark.createDataFrame([tuple(row.values()) for row in rows if row["snapshot_date"] in dates], INCIDENTS_DATA)
    grown, whole = IncidentHistory(spark, f"{tmp_path}/grown"), IncidentHistory(spark, f"{tmp_path}/whole")
    whole.build(table({day(n) for n in range(1, 10)}))
    grown.build(table({day(1), day(2)}))
    for n in (3, 5, 8, 9):
        grown.add(table({day(n)}))
    assert same_rows(spark_rows(grown.periods()), spark_rows(whole.periods())) is None
    assert grown.periods().where("valid_from < valid_to").count() > 0
    for dates in ({day(9)}, {day(3)}, {day(10)}):
        with pytest.raises(ValueError):
            grown.add(table(dates))


def test_restored_incidents_are_stored_as_last_reported(spark, tmp_path):
    def landed(number, n, tile, status, *incidents):
        body = json.dumps({"incidents": [{"properties": {"id": i, "delay": delay}, "geometry": {"coordinates": [1.0, 2.0]}} for i, delay in incidents]})
        at = dt.datetime(2025, 3, n, number % 24)
        return number, tile, "EU", day(n), at, at, status, 1, body if status == 200 else None

    rows = [
        landed(1, 1, "a", 200, ("x", 1), ("y", 1)), landed(2, 1, "a", 200, ("x", 2)), landed(3, 2, "a", 429), landed(4, 2, "b", 200),
        landed(5, 4, "a", 200, ("x", 5)), landed(6, 4, "b", 200, ("y", 5)),
    ]
    found = fill_missed_snapshots(spark.createDataFrame(rows + rows[:2], TILE_RESPONSES), str(tmp_path))
    # Tile b answered on day 2 without y, so y is missed on day 3 alone.
    assert sorted(tuple(row) for row in found.collect()) == [(day(n), i, day(1), day(4)) for n, i in ((2, "x"), (3, "x"), (3, "y"))]
    stored = spark.read.parquet(f"{tmp_path}/restored_incidents_data").select("snapshot_date", "id", "delay").collect()
    assert sorted(map(tuple, stored)) == [(day(2), "x", 2), (day(3), "x", 2), (day(3), "y", 1)]
    cells = spark.read.parquet(f"{tmp_path}/restored_incidents_coordinates").select("id", "lon", "lat").distinct().collect()
    assert sorted(map(tuple, cells)) == [("x", 1.0, 2.0), ("y", 1.0, 2.0)]
