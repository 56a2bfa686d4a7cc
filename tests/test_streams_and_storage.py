"""Streams stopped, resumed and fed replays give the one-batch result;
stored tables, cache versions and plans behave as designed."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadfeed import jobs
from roadfeed.plans import landings, models, reports, workflow
from roadfeed.plans.reference_sql import BY_JOB
from roadfeed.sources.tables import read_table
from roadfeed.streaming import counters
from roadfeed.streaming.landing import (
    LakeLayout,
    ingest_landings,
    read_incident_cells,
    read_incidents_coordinates,
    read_incidents_data,
)
from roadfeed.streaming.refresh import stream_all_models, stream_daily_refresh
from tests.compare import duckdb_rows, same_rows, spark_rows


@pytest.fixture(scope="module")
def landing_parts(spark, data_root):
    """The landing table cut into three files in landed_at order, plus a file
    replaying some landings of the first part."""
    base = f"{data_root}/sf0.001"
    responses = read_table(spark, base, "tile_responses")
    folder = tempfile.mkdtemp(prefix="landing-parts-")
    ordered = responses.withColumn("_part", F.ntile(3).over(Window.orderBy("landed_at", "response_id")))
    for part in (1, 2, 3):
        ordered.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{folder}/part{part}")
    ordered.where(F.col("_part") == 1).drop("_part").limit(25).coalesce(1).write.parquet(f"{folder}/replay")
    return base, folder


def _copy(src_folder, dst):
    import glob
    import shutil

    for f in glob.glob(f"{src_folder}/*.parquet"):
        shutil.copy(f, dst)


def test_ingest_resumes_without_loss_or_repeats(spark, landing_parts):
    base, folder = landing_parts
    landing = tempfile.mkdtemp(prefix="landing-")
    layout = LakeLayout(tempfile.mkdtemp(prefix="lake-"))
    _copy(f"{folder}/part1", landing)
    ingest_landings(spark, landing, layout, max_files_per_trigger=1)
    _copy(f"{folder}/part2", landing)
    _copy(f"{folder}/replay", landing)
    ingest_landings(spark, landing, layout, max_files_per_trigger=1)
    _copy(f"{folder}/part3", landing)
    ingest_landings(spark, landing, layout, max_files_per_trigger=1)
    expected = landings.ingested_incidents(read_table(spark, base, "tile_responses"))
    assert same_rows(spark_rows(read_incident_cells(spark, layout)), spark_rows(expected)) is None
    written = read_incidents_data(spark, layout).select("id", "snapshot_date", "startTime")
    from roadfeed.sources.responses import as_incidents_data, distinct_landings, landed_incidents

    batch = as_incidents_data(landed_incidents(distinct_landings(read_table(spark, base, "tile_responses"))))
    assert same_rows(spark_rows(written), spark_rows(batch.select("id", "snapshot_date", "startTime"))) is None


def test_counters_resume_and_ignore_replays(spark, landing_parts):
    base, folder = landing_parts
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="counters-")
    _copy(f"{folder}/part1", landing)
    counters.stream_snapshot_counts(spark, landing, root)
    counters.late_landings(spark, landing, root)
    for p in ("part2", "replay", "part3"):
        _copy(f"{folder}/{p}", landing)
    counts = counters.stream_snapshot_counts(spark, landing, root)
    late = counters.late_landings(spark, landing, root)
    assert same_rows(spark_rows(counts), spark_rows(jobs.stream_snapshot_counts(spark, base))) is None
    assert same_rows(spark_rows(late), spark_rows(jobs.late_landings(spark, base))) is None


def test_counters_take_landings_in_any_order(spark, landing_parts):
    base, folder = landing_parts
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="counters-")
    for p in ("part3", "part1", "replay", "part2"):
        _copy(f"{folder}/{p}", landing)
        counts = counters.stream_snapshot_counts(spark, landing, root)
        late = counters.late_landings(spark, landing, root)
    assert same_rows(spark_rows(counts), spark_rows(jobs.stream_snapshot_counts(spark, base))) is None
    assert same_rows(spark_rows(late), spark_rows(jobs.late_landings(spark, base))) is None


def test_daily_refresh_stream_equals_batch(spark, landing_parts):
    base, folder = landing_parts
    landing = tempfile.mkdtemp(prefix="landing-")
    layout = LakeLayout(tempfile.mkdtemp(prefix="lake-"))
    replies = read_table(spark, base, "geocoder_replies")
    seed = read_table(spark, base, "zone_cache")
    _copy(f"{folder}/part1", landing)
    stream_daily_refresh(spark, landing, layout, replies, zone_seed=seed, max_files_per_trigger=1)
    for p in ("part2", "replay", "part3"):
        _copy(f"{folder}/{p}", landing)
    streamed = stream_daily_refresh(spark, landing, layout, replies, zone_seed=seed, max_files_per_trigger=1)

    from roadfeed.sources.responses import as_incidents_coordinates, as_incidents_data, distinct_landings, landed_incidents

    incidents = landed_incidents(distinct_landings(read_table(spark, base, "tile_responses")))
    coords = as_incidents_coordinates(incidents)
    cache = workflow.refresh_zone_cache(spark, coords, seed, replies, tempfile.mkdtemp(prefix="cache-"))
    batch = reports.daily_matrix(models.incident_facts(as_incidents_data(incidents), coords, cache), "country")
    assert same_rows(spark_rows(streamed), spark_rows(batch.select(*streamed.columns))) is None


def test_only_replayed_bodies_are_shuffled(spark, tmp_path):
    from roadfeed.sources.responses import distinct_bodies

    # Made-up landings: 2 and the null id are replayed.
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "d"), (None, "d")], "response_id bigint, body string")
    rows.write.parquet(f"{tmp_path}/rows")
    found = distinct_bodies(spark.read.parquet(f"{tmp_path}/rows"))
    assert sorted(r["body"] for r in found.collect()) == ["a", "b", "c", "d"]
    once = found.where("response_id = 1")
    assert "LeftAnti" in _plan(once)


def test_parsed_incidents_are_stored_without_their_course(spark, landing_parts):
    base, folder = landing_parts
    layout = LakeLayout(tempfile.mkdtemp(prefix="lake-"))
    ingest_landings(spark, f"{folder}/part1", layout)
    stored = spark.read.parquet(layout.parsed)
    assert "vertices" not in stored.columns and stored.schema["incident"].dataType.fieldNames() == ["type", "properties"]


def test_streamed_models_equal_models_built_anew(spark, landing_parts, tmp_path):
    base, folder = landing_parts
    landing = tempfile.mkdtemp(prefix="landing-")
    layout = LakeLayout(tempfile.mkdtemp(prefix="lake-"))
    replies, seed = read_table(spark, base, "geocoder_replies"), read_table(spark, base, "zone_cache")
    # The answers for some cells arrive only after their first landings.
    known = replies.where(F.pmod(F.xxhash64("lon", "lat"), F.lit(2)) == 0)
    for part, answers in (("part2", known), ("part1", replies), ("replay", replies), ("part3", replies)):
        _copy(f"{folder}/{part}", landing)
        sizes = stream_all_models(spark, landing, layout, answers, zone_seed=seed)
    # DuckDB builds every model from what was ingested.
    for name, rows in (("incidents_data", read_incidents_data(spark, layout)), ("incidents_coordinates", read_incidents_coordinates(spark, layout)), ("zone_cache", workflow.zone_store(spark, layout.zones).read())):
        rows.coalesce(1).write.parquet(f"{tmp_path}/parts/{name}")
        _copy(f"{tmp_path}/parts/{name}", f"{tmp_path}/{name}.parquet")
    for name in ("tile_responses", "geocoder_replies", "tile_list", "box_entries", "supported_codes"):
        os.symlink(f"{base}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    counted = {(row["snapshot_date"], row["table_name"]): (row["rows"], row["filled"]) for row in sizes.collect()}
    dates = {row[0] for row in read_table(spark, base, "tile_responses").select("snapshot_date").distinct().collect()}
    assert set(counted) == {(date, name) for date in dates for name in workflow.MODEL_NAMES}
    for name in workflow.MODEL_NAMES:
        columns, expected = duckdb_rows(str(tmp_path), BY_JOB[name])
        assert same_rows(spark_rows(spark.read.parquet(f"{layout.models}/{name}").select(*columns)), expected) is None, name
        at = columns.index("snapshot_date")
        for date in dates:
            rows = [row for row in expected if row[at] == date]
            assert counted[date, name] == (len(rows), sum(value is not None for row in rows for value in row))


def test_named_tables_are_replaced_whole(spark, data_root, tmp_path):
    tables = [read_table(spark, f"{data_root}/sf0.001", name) for name in ("incidents_data", "incidents_coordinates", "zone_cache")]
    earlier = [tables[0].where("snapshot_date < '2025-01-01'"), *tables[1:]]
    for n, source in enumerate((earlier, tables)):
        published = workflow.publish_named_tables(*source, "made_up_database", f"{tmp_path}/{n}")
        assert sorted(published) == sorted(workflow.PUBLISHED_TABLES)
    later = spark.newSession()
    newest = tables[0].agg(F.max("snapshot_date")).first()[0]
    for name in workflow.PUBLISHED_TABLES:
        rows = later.table(f"made_up_database.{name}")
        assert name == "zones" or {row[0] for row in rows.select("snapshot_date").distinct().collect()} <= {newest}
        assert rows.count() == published[name].count()
    plan = _plan(later.table("made_up_database.incident_facts").where("occurence_date = '2025-02-01'"))
    assert "PartitionFilters: [isnotnull(occurence_date" in plan


def test_cache_refresh_twice_adds_nothing(spark, data_root):
    base = f"{data_root}/sf0.001"
    coords = read_table(spark, base, "incidents_coordinates")
    replies = read_table(spark, base, "geocoder_replies")
    root = tempfile.mkdtemp(prefix="cache-")
    first = workflow.refresh_zone_cache(spark, coords, read_table(spark, base, "zone_cache"), replies, root)
    n_first = first.count()
    store = workflow.zone_store(spark, root)
    assert workflow.add_answers(store, coords, replies) is None
    assert store.read().count() == n_first > read_table(spark, base, "zone_cache").count()


def test_build_stores_every_model(spark, data_root):
    base = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="models-")
    tables = workflow.build_incident_models(
        spark, read_table(spark, base, "incidents_data"), read_table(spark, base, "incidents_coordinates"),
        read_table(spark, base, "zone_cache"), root,
    )
    assert sorted(tables) == sorted(workflow.MODEL_NAMES)
    for name in ("country_summary", "peak_hours", "daily_totals", "time_between_incidents", "cause_breakdown"):
        assert same_rows(spark_rows(tables[name]), spark_rows(getattr(jobs, name)(spark, base))) is None, name
    stored = spark.read.parquet(f"{root}/incident_facts")
    plan = reports.daily_totals(stored)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(occurence_date" in plan and "2025-01-01" in plan


def test_load_latest_replaces_earlier_loads(spark, data_root):
    base = f"{data_root}/sf0.001"
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    data = read_table(spark, base, "incidents_data")
    earlier = data.where(F.col("snapshot_date") < F.lit("2025-01-01"))
    workflow.load_latest_snapshot(spark, earlier, read_table(spark, base, "incidents_coordinates"), read_table(spark, base, "zone_cache"), warehouse)
    loaded = workflow.load_latest_snapshot(spark, data, read_table(spark, base, "incidents_coordinates"), read_table(spark, base, "zone_cache"), warehouse)
    dates = {r[0] for r in loaded["incidents"].select("snapshot_date").distinct().collect()}
    coord_dates = {r[0] for r in loaded["coordinates"].select("snapshot_date").distinct().collect()}
    assert len(dates) == 1 and dates == coord_dates


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "staged_incidents", "incident_locations", "country_daily_causes", "country_summary",
    "cause_breakdown", "peak_hours", "daily_totals", "time_between_incidents", "city_summary",
    "analysis_table", "incident_gaps", "mean_gap_by_month",
])
def test_model_plans_stay_in_the_jvm(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_overlap_join_has_no_cartesian_product(spark, data_root):
    plan = _plan(jobs.overlapping_tiles(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(jobs.daily_totals(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema" in plan
    for line in plan.splitlines():
        if "incidents_data.parquet" in line and "ReadSchema" in line:
            schema = line.split("ReadSchema:")[1]
            assert "roadNumbers" not in schema and "tmc" not in schema and "events" not in schema


def test_versioned_table_compaction_keeps_rows(spark, data_root):
    from roadfeed.schemas import ZONES
    from roadfeed.sources.lake import VersionedTable

    zones_table = read_table(spark, f"{data_root}/sf0.001", "zone_cache")
    store = VersionedTable(spark, tempfile.mkdtemp(prefix="versions-"), ZONES)
    assert store.read().count() == 0 and store.compact() is None
    store.append_version(zones_table.limit(10))
    store.append_version(zones_table.limit(3).withColumn("hamlet", F.lit("made-up")))
    before = spark_rows(store.read())
    assert store.compact() == 3
    assert store.committed_versions() == [3]
    assert same_rows(spark_rows(store.read()), before) is None
    store.append_version(zones_table.limit(2))
    assert store.committed_versions() == [3, 4] and store.read().count() == 15


def test_stored_facts_are_sorted_within_each_day(spark, data_root):
    import glob

    import pyarrow.parquet as pq

    from roadfeed.plans.workflow import FACT_SORT

    base = f"{data_root}/sf0.01"
    stored = jobs.incident_facts(spark, base)
    root = stored.inputFiles()[0].split("/occurence_date=")[0].replace("file:", "")
    folders = glob.glob(f"{root}/occurence_date=*")
    assert len(folders) == stored.select("occurence_date").distinct().count()

    def key(row):
        return tuple((v is not None, v) for v in row)

    for path in glob.glob(f"{root}/occurence_date=*/*.parquet"):
        table = pq.ParquetFile(path).read(columns=FACT_SORT).to_pylist()
        rows = [tuple(r[c] for c in FACT_SORT) for r in table]
        assert [key(r) for r in rows] == sorted(key(r) for r in rows), path
