"""Hand-computed answers on small rows the tests build themselves."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadfeed.functions.geometry import cell_of, normalize_vertices
from roadfeed.functions.labels import label_cause
from roadfeed.functions.times import parse_feed_time
from roadfeed.plans import fetch, models, reports, tiling, zones
from roadfeed.schemas import CORRECTED_CAUSE_LABELS, INCIDENTS_COORDINATES, INCIDENTS_DATA, ZONES

D = dt.date(2025, 2, 1)


def _cells(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    lon, lat = cell_of(normalize_vertices(F.col("c")))
    return [(r[0], r[1]) for r in df.select(lon, lat).collect()]


def test_cells_of_points_lines_and_broken_geometry(spark):
    got = _cells(spark, ["[2.351, 48.857]", "[[0, 0], [0, 0], [3, 3]]", "[[1, 10], [3]]", "[]", "[[]]"])
    assert got == [(2.35, 48.86), (1.0, 1.0), (2.0, 10.0), (None, None), (None, None)]


def test_strict_feed_times(spark):
    texts = ["2025-02-30T00:00:00Z", "2025-13-01T00:00:00Z", "2025-01-07 08:15:00", "",
             "2025-03-05T07:31:00.000Z", "2025-01-07T08:15:00+01:00", "2024-02-29T23:59:59Z", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_feed_time(F.col("t"))).collect()]
    assert got == [None] * 6 + [dt.datetime(2024, 2, 29, 23, 59, 59), None]


def test_cause_labels_default_and_corrected(spark):
    df = spark.createDataFrame([(12,), (13,), (14,), (0,), (None,)], "c long")
    default = [r[0] for r in df.select(label_cause(F.col("c"))).collect()]
    corrected = [r[0] for r in df.select(label_cause(F.col("c"), CORRECTED_CAUSE_LABELS)).collect()]
    assert default == ["broken_down_vehicle", None, None, "unknown", None]
    assert corrected == [None, None, "broken_down_vehicle", "unknown", None]


def _zones(spark, cells):
    rows = [(lon, lat) + (None,) * 12 for lon, lat in cells]
    return spark.createDataFrame(rows, ZONES)


def _coords(spark, cells, server="EU"):
    return spark.createDataFrame([("x", server, lon, lat, D) for lon, lat in cells], INCIDENTS_COORDINATES)


def test_unknown_cells_by_pair_and_by_axis(spark):
    cache = _zones(spark, [(1.0, 2.0), (3.0, 4.0)])
    cells = _coords(spark, [(1.0, 2.0), (1.0, 4.0), (1.0, 9.0), (8.0, 9.0)])
    by_pair = {(r["lon"], r["lat"]) for r in zones.cells_to_geocode(cells, cache).collect()}
    by_axis = {(r["lon"], r["lat"]) for r in zones.unknown_cells_by_axis(cells, cache).collect()}
    assert by_pair == {(1.0, 4.0), (1.0, 9.0), (8.0, 9.0)}
    assert by_axis == {(8.0, 9.0)}


def test_cell_seen_through_two_servers_is_requested_once(spark):
    cells = _coords(spark, [(5.0, 5.0)], "US").unionByName(_coords(spark, [(5.0, 5.0)], "EU"))
    out = zones.cells_to_geocode(cells, _zones(spark, [])).collect()
    assert [(r["server"], r["endpoint"], r["rows"]) for r in out] == [("EU", "EU", 2)]


def _facts(spark, rows):
    """Fact rows (start text, cause code, city, country); made up for the test."""
    data = [
        (f"i{n}", code, 1, None, start, None, None, None, 1.0, 10, None, None, "certain", 1, None, None, "EU", D)
        for n, (start, code, _, _) in enumerate(rows)
    ]
    coords = [(f"i{n}", "EU", float(n), 0.0, D) for n in range(len(rows))]
    zone_rows = [(float(n), 0.0, None, country, None, None, None, None, city) + (None,) * 5
                 for n, (_, _, city, country) in enumerate(rows)]
    return models.incident_facts(
        spark.createDataFrame(data, INCIDENTS_DATA),
        spark.createDataFrame(coords, INCIDENTS_COORDINATES),
        spark.createDataFrame(zone_rows, ZONES),
    )


def test_gap_text_and_month_of_earlier_incident(spark):
    facts = _facts(spark, [
        ("2025-01-31T23:58:00Z", 6, "A", "C"),
        ("2025-01-31T23:59:00Z", 6, "B", "C"),
        ("2025-02-01T00:01:00Z", 6, "A", "C"),
    ])
    got = {(r["occurence_month"], r["avg_time_between_incidents"], r["day"])
           for r in reports.time_between_incidents(facts).collect()}
    assert got == {(1, "90.00 s", dt.date(2025, 1, 1)), (2, None, dt.date(2025, 2, 1))}


def test_daily_matrix_total_counts_null_causes(spark):
    facts = _facts(spark, [
        ("2025-01-05T10:00:00Z", 6, "A", "C"),
        ("2025-01-05T11:00:00Z", 6, "A", "C"),
        ("2025-01-05T12:00:00Z", 13, "A", "C"),
    ])
    daily = reports.daily_matrix(facts).collect()
    assert len(daily) == 1 and daily[0]["total_incidents"] == 3 and daily[0]["jam"] == 2
    assert daily[0]["accident"] is None
    assert len(reports.cause_breakdown(reports.daily_matrix(facts)).collect()) == 1


def test_summary_rounds_mean_half_away_from_zero(spark):
    facts = _facts(spark, [
        ("2025-01-01T10:00:00Z", 6, "A", "C"),
        ("2025-01-03T10:00:00Z", 6, "A", "C"), ("2025-01-03T11:00:00Z", 6, "A", "C"),
        ("2025-01-05T10:00:00Z", 6, "A", "C"), ("2025-01-05T11:00:00Z", 6, "A", "C"),
    ])
    row = reports.daily_summary(reports.daily_matrix(facts)).collect()[0]
    assert (row["total_incidents"], row["avg_incidents_per_day"]) == (5, 1.67)
    assert (row["max_incidents_per_day"], row["min_incidents_per_day"]) == (2, 1)


def test_peak_hours_keep_all_ties(spark):
    facts = _facts(spark, [(f"2025-01-05T{h:02d}:00:00Z", 6, "A", "C") for h in range(24)])
    out = reports.peak_hours(facts).collect()
    assert len(out) == 24 and {r["hour_rank"] for r in out} == {1}


def test_daily_totals_year_boundary(spark):
    facts = _facts(spark, [("2024-12-31T23:59:59Z", 6, "A", "C"), ("2025-01-01T00:00:00Z", 6, "A", "C")])
    assert [r["occurence_date"] for r in reports.daily_totals(facts).collect()] == [dt.date(2025, 1, 1)]
    assert reports.daily_matrix(facts).count() == 2


@pytest.mark.parametrize("bounds, tiles", [
    ([10.0, 20.0, 10.5, 20.25], 1),
    ([-3.5, 11.0, 12.25, 19.5], 18 * 8),
    ([-180.0, 30.5, 180.0, 62.0], 400 * 27),
])
def test_grid_sizes_of_known_boxes(spark, bounds, tiles):
    boxes = spark.createDataFrame([("XX", "Box", *bounds)], "country string, name string, min_lon double, min_lat double, max_lon double, max_lat double")
    grid = tiling.tile_boxes(boxes)
    assert grid.count() == tiles == tiling.grid_sizes(boxes).first()["tiles"]
    area = grid.select(F.sum((F.col("max_lon") - F.col("min_lon")) * (F.col("max_lat") - F.col("min_lat")))).first()[0]
    assert area == pytest.approx((bounds[2] - bounds[0]) * (bounds[3] - bounds[1]), rel=1e-9)
    edges = grid.agg(F.min("min_lon"), F.min("min_lat"), F.max("max_lon"), F.max("max_lat")).first()
    assert list(edges) == pytest.approx(bounds, abs=1e-9)


class Scripted:
    """A made-up transport answering from a fixed script of outcomes."""

    def __init__(self, script):
        self.script = list(script)

    def __call__(self, request):
        outcome = self.script.pop(0)
        if outcome == "down":
            raise ConnectionError("made-up outage")
        return outcome, '{"incidents": []}' if outcome == 200 else None


@pytest.mark.parametrize("script, expected", [
    ([429, 429, 200], (200, 3)),
    ([429] * 5, (429, 5)),
    ([500], (500, 1)),
    (["down", 200], (200, 2)),
    (["down"] * 5, (None, 5)),
])
def test_retry_policy(script, expected):
    waits = []
    status, attempts, body = fetch.request_with_policy(Scripted(script), {}, fetch.INCIDENT_POLICY, waits.append)
    assert (status, attempts) == expected
    assert (body is not None) == (status == 200)
    assert waits.count(5.0) == sum(1 for s in script[:attempts] if s in (429, "down"))


def test_geocoder_pauses_after_success():
    waits = []
    fetch.request_with_policy(Scripted([429, 200]), {}, fetch.GEOCODER_POLICY, waits.append)
    assert waits == [2.0, 0.7]


def answer_by_tile(request):
    """Made-up incident API: tile t-0 is rate limited, the others answer."""
    row = request["row"]
    if row["tile_id"] == "t-0":
        return 429, '{"error": "made-up limit"}'
    return 200, '{"incidents": [{"type": "Feature", "geometry": {"type": "Point", "coordinates": [1.0, 2.0]}, "properties": {"id": "%s"}}]}' % row["tile_id"]


def test_fetch_tiles_lands_one_row_per_tile(spark):
    tiles = spark.createDataFrame(
        [(f"t-{i}", "EU" if i % 2 else None, f"{i},0,{i + 1},1") for i in range(4)],
        "tile_id string, server string, request_bbox string",
    )
    landed = fetch.fetch_tiles(tiles, answer_by_tile, D, sleep=lambda s: None).collect()
    by_tile = {r["tile_id"]: r for r in landed}
    assert set(by_tile) == {"t-0", "t-1", "t-2", "t-3"}
    assert (by_tile["t-0"]["status"], by_tile["t-0"]["attempts"]) == (429, 5)
    assert all(by_tile[t]["status"] == 200 and by_tile[t]["attempts"] == 1 for t in ("t-1", "t-2", "t-3"))
    assert len({r["response_id"] for r in landed}) == 4


def test_tile_file_and_missing_snapshots(spark, tmp_path):
    import json

    from roadfeed.schemas import INCIDENTS_COORDINATES as COORDS
    from roadfeed.sources import lake
    from roadfeed.sources.tile_list import read_tile_file, scan_tile_list

    tiles = [
        {"tile_id": "t-1", "country": "XQ", "bbox": "1.5,2,3.25,4", "server": "US"},
        {"tile_id": "t-2", "country": None, "bbox": "1, 2, 3", "server": None},
    ]
    path = tmp_path / "tiles.json"
    path.write_text(json.dumps(tiles))
    got = {r["tile_id"]: r for r in scan_tile_list(read_tile_file(spark, str(path))).collect()}
    assert got["t-1"]["request_bbox"] == "1.5,2.0,3.25,4.0" and got["t-1"]["server_used"] == "US"
    assert got["t-2"]["min_lon"] is None and got["t-2"]["server_used"] == "EU"
    assert lake.read_snapshots(spark, str(tmp_path / "absent"), COORDS, missing_ok=True).count() == 0
    with pytest.raises(Exception):
        lake.read_snapshots(spark, str(tmp_path / "absent"), COORDS).count()
    written = spark.createDataFrame([("a", "EU", 1.0, 2.0, D)], COORDS)
    lake.write_snapshots(written, str(tmp_path / "snaps"))
    later = spark.createDataFrame([("b", "EU", 1.0, 2.0, D + dt.timedelta(days=1))], COORDS)
    lake.write_snapshots(later, str(tmp_path / "snaps"))
    lake.write_snapshots(later, str(tmp_path / "snaps"))
    ids = sorted(r["id"] for r in lake.read_snapshots(spark, str(tmp_path / "snaps"), COORDS).collect())
    assert ids == ["a", "b"]


def _reply(lon, body, at=1, status=200):
    return (lon, 4.0, "EU", status, 1, body, dt.datetime(2025, 3, 1, at))


def test_cache_keeps_new_columns_and_asks_empty_answers_again(spark, tmp_path):
    from roadfeed.plans.workflow import refresh_zone_cache
    from roadfeed.sources.tables import read_table

    # Replies made up for the test: a new key, a key that differs in case only, and blank bodies.
    bodies = [
        _reply(3.0, '{"address":{"village":"New","hamlet":"Made-up","City":"Upper","lon":"x"}}'),
        _reply(3.0, "", at=2), _reply(5.0, " "), _reply(6.0, '{"address":{}}xyz'),
    ]
    schema = "lon double, lat double, server string, status bigint, attempts bigint, body string, replied_at timestamp"
    replies = spark.createDataFrame(bodies, schema)
    cells = spark.createDataFrame([("a", "EU", x, 4.0, D) for x in (3.0, 5.0, 6.0, 7.0)], INCIDENTS_COORDINATES)
    cache = _zones(spark, [(1.0, 2.0)]).withColumn("city", F.lit("Cached"))
    first = refresh_zone_cache(spark, cells, cache, replies, str(tmp_path / "first"))
    out = {r["lon"]: r for r in first.collect()}
    assert set(out) == {1.0, 3.0}
    assert out[1.0]["city"] == "Cached" and out[1.0]["village"] is None and out[1.0]["hamlet"] is None
    assert out[3.0]["village"] == "New" and out[3.0]["city"] == "Upper" and out[3.0]["hamlet"] == "Made-up"

    first.write.parquet(str(tmp_path / "zone_cache.parquet"))
    later = spark.createDataFrame([_reply(7.0, '{"address":{"Hamlet":"Later"}}')], schema)
    second = refresh_zone_cache(spark, cells, read_table(spark, str(tmp_path), "zone_cache"), later, str(tmp_path / "second"))
    assert {r["lon"]: r["hamlet"] for r in second.collect()} == {1.0: None, 3.0: "Made-up", 7.0: "Later"}


def test_command_line_runs_a_job(spark, data_root, tmp_path):
    from roadfeed.__main__ import job_names, main

    assert "peak_hours" in job_names() and "_t" not in job_names()
    out = str(tmp_path / "totals")
    assert main(["daily_totals", f"{data_root}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(SystemExit):
        main(["no_such_job", f"{data_root}/sf0.001", out])


def _incident(id_, events, start="2025-01-05T10:00:00Z"):
    """A made-up feed row with the given events list."""
    return (id_, 6, 1, events, start, None, None, None, 1.0, 10, None, None, "certain", 1, None, None, "EU", D)


def test_repeated_id_multiplies_facts_and_dedupe_keeps_one(spark):
    data = spark.createDataFrame([_incident("a", None), _incident("a", None)], INCIDENTS_DATA)
    coords = spark.createDataFrame([("a", "EU", 1.0, 1.0, D), ("a", "EU", 1.0, 1.0, D)], INCIDENTS_COORDINATES)
    cache = spark.createDataFrame([(1.0, 1.0, None, "C", None, None, None, None, "X") + (None,) * 5], ZONES)
    assert models.staged_incidents(data).count() == 2
    assert models.incident_locations(coords, cache).count() == 2
    assert models.incident_facts(data, coords, cache).count() == 4
    assert models.incident_facts_deduped(data, coords, cache).count() == 1


def test_first_event_lowest_position_then_code(spark):
    def ev(code):
        return {"description": f"made-up {code}", "code": code, "iconCategory": 6}

    data = spark.createDataFrame(
        [_incident("a", [ev(701), ev(101)]), _incident("b", []), _incident("c", None), _incident(None, [ev(5)])],
        INCIDENTS_DATA,
    )
    got = {r["id"]: r["code"] for r in models.staged_incidents(data).collect()}
    assert got == {"a": 701, "b": None, "c": None, None: None}


def test_summary_totals_equal_daily_totals(spark, data_root):
    from roadfeed import jobs

    base = f"{data_root}/odd"
    daily = reports.daily_matrix(jobs._facts(spark, base))
    summary = reports.daily_summary(daily)
    total = F.sum("total_incidents")
    assert summary.agg(total).first()[0] == daily.agg(total).first()[0]
    per_cause = [F.sum(c) for c in ("jam", "road_works", "accident")]
    assert list(summary.agg(*per_cause).first()) == list(daily.agg(*per_cause).first())


def test_request_bbox_text_has_no_exponent(spark):
    from roadfeed.sources.tile_list import scan_tile_list

    tiles = spark.createDataFrame([("t", None, "0.0001, -0.0005,10000000,12345678.5", None)], "tile_id string, country string, bbox string, server string")
    assert scan_tile_list(tiles).first()["request_bbox"] == "0.0001,-0.0005,10000000.0,12345678.5"


def _landing(response_id, body, day=D, landed_at=dt.datetime(2025, 3, 2), status=200):
    return (response_id, f"tl-{response_id}", "EU", day, dt.datetime(2025, 3, 1), landed_at, status, 1, body)


def test_only_whole_json_bodies_count(spark):
    from roadfeed.plans import landings
    from roadfeed.schemas import TILE_RESPONSES

    # Bodies made up for the test; the expected outcome stands beside each.
    bodies = [
        ("", "malformed"), ("  ", "malformed"), (None, "malformed"), ('{"incidents":[]}xyz', "malformed"),
        ('{"incidents":[]}]', "malformed"), ('{"incidents":[]},{}', "malformed"), ('{"incidents":[{"a"', "malformed"),
        ('{"incidents":[]}', "ok"), (' {"incidents":[{},{}]} ', "ok"), ('{"incidents":{}}', "ok"), ("[1]", "ok"), ("5", "ok"),
    ]
    rows = spark.createDataFrame([_landing(i, body) for i, (body, _) in enumerate(bodies)], TILE_RESPONSES)
    out = {r["tile_id"]: r for r in landings.response_outcomes(rows).collect()}
    for i, (body, outcome) in enumerate(bodies):
        assert out[f"tl-{i}"][outcome] == 1, body
    assert out["tl-8"]["incidents"] == 2
    assert {r["response_id"] for r in landings.malformed_responses(rows).collect()} == {0, 1, 2, 3, 4, 5, 6, 9, 10, 11}
    plan = landings.unlocatable_incidents(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("_end,BooleanType") == 1


def test_each_incident_is_parsed_once(spark):
    from roadfeed.plans import landings
    from roadfeed.schemas import TILE_RESPONSES

    # Incidents made up for the test: with a cell, without any number, and without geometry.
    body = """{"incidents":[{"geometry":{"coordinates":[[1,2],[3,4]]},"properties":{"id":"a"}},
        {"geometry":{"coordinates":[[],[]]},"properties":{"id":"b"}}, {"properties":{"id":"c"}}]}"""
    found = landings.unlocatable_incidents(spark.createDataFrame([_landing(1, body)], TILE_RESPONSES))
    assert {(r["id"], r["vertices"]) for r in found.collect()} >= {("b", 2)}
    assert "a" not in {r["id"] for r in found.collect()}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("StructField(geometry") == 1


def test_replays_differ_by_microseconds(spark):
    from roadfeed.plans import landings
    from roadfeed.schemas import TILE_RESPONSES

    times = [dt.datetime(2025, 3, 2, microsecond=us) for us in (100, 900)]
    rows = [_landing(1, "x", landed_at=times[0]), _landing(1, "x", landed_at=times[1])] + [_landing(2, "x")] * 2
    out = landings.replayed_landings(spark.createDataFrame(rows, TILE_RESPONSES)).collect()
    assert {r["response_id"]: r["identical"] for r in out} == {1: False, 2: True}


def test_times_and_bounds_take_only_their_exact_form(spark):
    texts = spark.createDataFrame([("2025-02-01T10:00:00Z",), ("2025-02-01T10:00:00Z\n",)], "t string")
    assert [r[0] is None for r in texts.select(parse_feed_time(F.col("t"))).collect()] == [False, True]
    from roadfeed.sources.tile_list import scan_tile_list

    boxes = ["1,2,3,4", "-1.5, 2e0,.5,4.", "1,2,3,NaN", "1d,2,3f,4", "1,2,3,Infinity", "1,2,3"]
    tiles = spark.createDataFrame([(b, None, b, None) for b in boxes], "tile_id string, country string, bbox string, server string")
    good = {r["tile_id"] for r in scan_tile_list(tiles).where("min_lon IS NOT NULL").collect()}
    assert good == set(boxes[:2])


def test_snapshot_without_ids_is_still_a_snapshot(spark):
    from roadfeed.plans.feed import snapshot_changes

    rows = [(D, "a"), (D, "b"), (D + dt.timedelta(1), None), (D + dt.timedelta(2), "a"), (D + dt.timedelta(3), "a"), (D + dt.timedelta(3), "c")]
    out = snapshot_changes(spark.createDataFrame(rows, "snapshot_date date, id string")).orderBy("snapshot_date").collect()
    assert [(r["active_ids"], r["new_ids"], r["gone_ids"], r["kept_ids"]) for r in out] == [(0, 0, 2, 0), (1, 1, 0, 0), (2, 1, 0, 1)]


def test_daily_run_again_replaces_its_day(spark, tmp_path):
    from roadfeed.plans.workflow import daily_run
    from roadfeed.streaming.landing import LakeLayout, read_incidents_data, stored_batches
    from roadfeed.schemas import TILE_RESPONSES

    tiles = spark.createDataFrame(
        [("t1", "A", "1,2,3,4", "EU"), ("t2", None, "broken", None)], "tile_id string, country string, bbox string, server string"
    )

    def run(ids):
        # A made-up answer with one incident per id.
        found = ",".join(
            f'{{"geometry":{{"coordinates":[1.0,2.0]}},"properties":{{"id":"{i}","startTime":"2025-02-01T10:00:00Z"}}}}' for i in ids
        )
        send = lambda request: (200, f'{{"incidents":[{found}]}}' if "bbox" in request["params"] else '{"address":{"country":"A"}}')
        models_ = daily_run(spark, tiles, send, send, str(tmp_path), D, sleep=lambda s: None)
        return models_, {r["id"] for r in read_incidents_data(spark, LakeLayout(str(tmp_path))).collect()}

    models_, ids = run(["a", "b"])
    assert ids == {"a", "b"} and {r["country"] for r in models_["incident_facts"].collect()} == {"A"}
    landed = {r["tile_id"]: r for r in stored_batches(spark, LakeLayout(str(tmp_path)).landing, TILE_RESPONSES).collect()}
    assert landed["t2"]["status"] is None and landed["t2"]["attempts"] == 0
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert run(["c"])[1] == {"c"}
        fetched = stored_batches(spark, LakeLayout(str(tmp_path)).landing, TILE_RESPONSES).select(F.unix_seconds("fetched_at")).first()[0]
        assert abs(fetched - dt.datetime.now(dt.timezone.utc).timestamp()) < 600
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert run([])[1] == set()


def test_dashboard_totals_merge_an_id_before_they_are_multiplied(spark):
    import re

    from roadfeed.plans.dashboard import dashboard_totals
    from roadfeed.schemas import INCIDENTS_COORDINATES, INCIDENTS_DATA, ZONES

    # Reports made up for the test: "a" has one cause on two days and another on the second; "b" is reported twice on one day.
    days = [dt.date(2025, 3, 1), dt.date(2025, 3, 2)]
    reports = [("a", 1, days[0]), ("a", 1, days[1]), ("a", 6, days[1]), ("b", 1, days[0]), ("b", 1, days[0])]
    values = [{"id": i, "iconCategory": cause, "startTime": "2025-03-01T08:00:00Z", "snapshot_date": day} for i, cause, day in reports]
    data = spark.createDataFrame([tuple(v.get(name) for name in INCIDENTS_DATA.fieldNames()) for v in values], INCIDENTS_DATA)
    cells = spark.createDataFrame([(i, "EU", None, None, day) for i, _, day in reports], INCIDENTS_COORDINATES)
    totals = dashboard_totals(data, cells, spark.createDataFrame([], ZONES))
    rows = {(r["filtered_by"], r["incident_cause"]): (r["incidents"], r["incident_days"]) for r in totals.collect()}
    assert rows["", None] == (2, 3)
    assert sorted(v for (by, _), v in rows.items() if by == "incident_cause") == [(1, 1), (2, 3)]
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(filtered_by[^)]*\bid#", plan)
