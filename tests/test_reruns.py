"""Fetching a day again, on responses made up for the test."""

import datetime as dt
import json

from roadfeed.plans.reruns import rerun_snapshot_days
from roadfeed.plans.workflow import daily_run
from roadfeed.schemas import TILE_LIST

SCHEMA = "response_id long, snapshot_date date, tile_id string, server string, status int, fetched_at timestamp, body string"


def body(*ids):
    return json.dumps({"incidents": [{"properties": {"id": i}, "geometry": {"coordinates": [1.0, 2.0]}} for i in ids]})


def test_newer_answers_replace_the_stored_day(spark, tmp_path):
    first, second = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    at = lambda hour: dt.datetime(2025, 3, 2, hour)
    earlier = [(1, first, "a", "EU", 200, at(1), body("x", "y")), (2, second, "a", "EU", 200, at(1), body("z"))]
    later = [(3, first, "a", "EU", 200, at(2), body()), (4, first, "a", "EU", 429, at(3), None), (5, first, "a", "EU", 200, at(4), "{")]
    root = str(tmp_path)
    assert rerun_snapshot_days(spark.createDataFrame(earlier, SCHEMA), root).count() == 3
    for _ in range(2):
        landed = spark.createDataFrame([row for row in earlier + later if row[1] == first] * 2, SCHEMA)
        assert rerun_snapshot_days(landed, root).count() == 0
        for name in ("incidents_data", "incidents_coordinates"):
            assert [row["id"] for row in spark.read.parquet(f"{root}/{name}").collect()] == ["z"]


def test_new_landings_alone_leave_other_tiles(spark, tmp_path):
    day, at = dt.date(2025, 3, 1), lambda hour: dt.datetime(2025, 3, 2, hour)
    runs = [
        [(1, day, "a", "EU", 200, at(1), body("x")), (2, day, "b", "EU", 200, at(1), body("y"))],
        [(3, day, "a", "EU", 200, at(2), body("z")), (4, day, "b", "EU", 429, at(2), None)],
        [(2, day, "b", "EU", 200, at(1), body("y"))],
    ]
    for rows, ids in zip(runs, (["x", "y"], ["y", "z"], ["y", "z"])):
        found = rerun_snapshot_days(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
        assert sorted(row["id"] for row in found.collect()) == ids
        assert sorted(row["id"] for row in spark.read.parquet(f"{tmp_path}/incidents_data").collect()) == ids


def test_a_repeated_daily_run_keeps_incidents_of_tiles_that_fail(spark, tmp_path):
    tiles = spark.createDataFrame([("t1", "XA", "1,2,3,4", "EU"), ("t2", "XA", "3,2,5,4", None)], TILE_LIST)
    no_wait, day = (lambda seconds: None), dt.date(2025, 3, 1)

    def geocoder(request):
        return 200, json.dumps({"lon": "1", "lat": "2", "address": {"country": "Made-up Land"}})

    def run(answers, **more):
        send = lambda request: answers[request["row"]["tile_id"]]
        return daily_run(spark, tiles, send, geocoder, str(tmp_path), day, sleep=no_wait, **more)

    limited = (429, None)
    steps = [
        ({"t1": limited, "t2": (500, None)}, []),
        ({"t1": (200, body("x")), "t2": (200, body("y"))}, ["x", "y"]),
        ({"t1": (200, body("z")), "t2": limited}, ["y", "z"]),
        ({"t1": limited, "t2": (200, body())}, ["z"]),
    ]
    for answers, ids in steps:
        staged = run(answers)["staged_incidents"]
        assert sorted(row["id"] for row in staged.collect()) == ids
    published = run(steps[1][0], database="made_up_daily")
    assert spark.table("made_up_daily.incident_locations").where("country = 'Made-up Land'").count() == published["incident_facts"].count() == 2
