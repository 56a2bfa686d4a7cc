"""Jobs whose result is only partly fixed, checked against the fixed part,
against brute force, or against their stated error bounds."""

import math
import re
from collections import defaultdict

import pytest

from roadfeed import jobs
from roadfeed.plans import reference_sql as sql
from tests.compare import duckdb_rows, same_rows, spark_rows

DATASETS = ["sf0.001", "odd"]


def _components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("dataset", DATASETS)
def test_incident_gaps_fixed_columns(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    df = jobs.incident_gaps(spark, base).drop("city")
    _, expected = duckdb_rows(base, sql.INCIDENT_GAPS_WITHOUT_CITY)
    assert same_rows(spark_rows(df), expected) is None


@pytest.mark.parametrize("dataset", DATASETS)
def test_incident_facts_deduped_keys(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    df = jobs.incident_facts_deduped(spark, base)
    rows = spark_rows(df.select("snapshot_date", "id"))
    assert len(rows) == len(set(rows))
    _, expected = duckdb_rows(base, sql.INCIDENT_FACTS_DEDUPED_KEYS)
    assert same_rows(rows, expected) is None


@pytest.mark.parametrize("dataset", DATASETS)
def test_overlap_tile_groups_match_union_find(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    got = {r["tile_id"]: (r["group_id"], r["group_size"]) for r in jobs.overlap_tile_groups(spark, base).collect()}
    nodes = [r[0] for r in duckdb_rows(base, sql.LISTED_TILES)[1]]
    links = duckdb_rows(base, sql.TILE_OVERLAP_LINKS)[1]
    assert got == _components(nodes, links)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_hotspots_match_union_find(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    got = {
        (round(r["lon"] * 100), round(r["lat"] * 100)): r
        for r in jobs.hotspot_cell_clusters(spark, base).collect()
    }
    busy = {(r[0], r[1]): r[2] for r in duckdb_rows(base, sql.BUSY_CELLS)[1]}
    links = [
        (c, (c[0] + dx, c[1] + dy))
        for c in busy for dx in (-1, 0, 1) for dy in (-1, 0, 1)
        if (dx, dy) != (0, 0) and (c[0] + dx, c[1] + dy) in busy
    ]
    comps = _components(list(busy), links)
    rows_by_root = defaultdict(int)
    for c, n in busy.items():
        rows_by_root[comps[c][0]] += n
    assert set(got) == set(busy)
    for c, r in got.items():
        root, size = comps[c]
        assert (round(r["hotspot_lon"] * 100), round(r["hotspot_lat"] * 100)) == root
        assert r["hotspot_cells"] == size
        assert r["hotspot_rows"] == rows_by_root[root]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    got = {(r["snapshot_date"], r["country"]): r for r in jobs.approx_distinct_incidents(spark, base).collect()}
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duckdb_rows(base, sql.DISTINCT_INCIDENTS)[1]}
    assert set(got) == set(exact)
    for k, (ids, rows) in exact.items():
        assert got[k]["rows"] == rows
        assert abs(got[k]["distinct_ids"] - ids) <= 0.05 * ids


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_delay_quantiles_rank_bounds(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    got = {(r["snapshot_date"], r["country"]): r for r in jobs.approx_delay_quantiles(spark, base).collect()}
    groups = {(r[0], r[1]): r[2] for r in duckdb_rows(base, sql.DELAYS_BY_GROUP)[1]}
    assert set(got) == set(groups)
    for k, delays in groups.items():
        n = len(delays)
        assert got[k]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            slack = 0.01 * n + 1
            positions = [i + 1 for i, d in enumerate(delays) if d == got[k][col]]
            assert positions, f"{col} is not a delay of the group"
            assert min(abs(p - target) for p in positions) <= slack


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_top_roads_bounds(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    got = defaultdict(dict)
    for r in jobs.approx_top_roads(spark, base).collect():
        got[r["snapshot_date"]][r["road"]] = r["rows"]
    exact = defaultdict(dict)
    day_rows = {}
    for d, road, rows, n in duckdb_rows(base, sql.ROAD_COUNTS)[1]:
        exact[d][road] = rows
        day_rows[d] = n
    for d, roads in exact.items():
        assert len(got[d]) <= 20
        for road, est in got[d].items():
            assert roads[road] <= est <= roads[road] + 0.01 * day_rows[d]
        heavy = [r for r, c in roads.items() if c > 0.02 * day_rows[d]]
        if len(heavy) <= 20:
            assert set(heavy) <= set(got[d])
        kept_min = min(got[d].values())
        assert all(c <= kept_min for r, c in roads.items() if r not in got[d])


@pytest.mark.parametrize("bucket_seconds", [60, 86400 * 400])
def test_gap_bucket_width_does_not_change_gaps(spark, data_root, bucket_seconds):
    from roadfeed.plans import reports

    base = f"{data_root}/odd"
    df = reports.incident_gaps(jobs._facts(spark, base), bucket_seconds=bucket_seconds).drop("city")
    _, expected = duckdb_rows(base, sql.INCIDENT_GAPS_WITHOUT_CITY)
    assert same_rows(spark_rows(df), expected) is None


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_duration_by_cause_rank_bounds(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    key = ("snapshot_date", "incident_cause", "magnitude_of_delay")
    got = {tuple(r[k] for k in key): r for r in jobs.incident_duration_by_cause(spark, base).collect()}
    groups = {(r[0], r[1], r[2]): r[3] for r in duckdb_rows(base, sql.DURATIONS_BY_GROUP)[1]}
    assert set(got) == set(groups)
    for k, minutes in groups.items():
        n = len(minutes)
        assert got[k]["incidents"] == n
        assert got[k]["mean_minutes"] == pytest.approx(sum(minutes) / n, rel=1e-9)
        for q, col in ((0.5, "median_minutes"), (0.9, "p90_minutes")):
            positions = [i + 1 for i, m in enumerate(minutes) if m == pytest.approx(got[k][col], rel=1e-12)]
            assert positions and min(abs(p - math.ceil(q * n)) for p in positions) <= 0.01 * n + 1


@pytest.mark.parametrize("dataset", DATASETS)
def test_built_tile_list_holds_exact_bounds(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    rows = []
    for tile_id, country, bbox, *rest in spark_rows(jobs.build_tile_list(spark, base)):
        assert re.fullmatch(r"-?[0-9.]+(,-?[0-9.]+){3}", bbox)
        rows.append((tile_id, country, str([float(x) for x in bbox.split(",")]), *rest))
    expected = [(tile_id, country, str(bbox), *rest) for tile_id, country, bbox, *rest in duckdb_rows(base, sql.BUILD_TILE_LIST)[1]]
    assert same_rows(rows, expected) is None
