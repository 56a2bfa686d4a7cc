"""Runnable jobs: each takes a session and the folder holding the feed's
tables (``<name>.parquet``) and returns its result as a DataFrame.

Jobs that must persist something (clustered tables, snapshots, cache
versions, stream checkpoints) write below ``spark.checkpoint.dir`` in a
fresh folder per run and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadfeed.plans import dashboard, feed, history, landings, models, periods, proximity, quality, repairs, reports, reruns, road_map, tiling, zones
from roadfeed.schemas import CORRECTED_CAUSE_LABELS
from roadfeed.session import new_run_dir, use_utc
from roadfeed.sources import lake
from roadfeed.sources.boxes import scan_country_boxes
from roadfeed.sources.tables import read_table, table_path
from roadfeed.sources.tile_list import scan_tile_list


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _landed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tile_responses")


def _facts(spark: SparkSession, base_dir: str, labels=None) -> DataFrame:
    use_utc(spark)
    args = [_t(spark, base_dir, "incidents_data"), _t(spark, base_dir, "incidents_coordinates"),
            _t(spark, base_dir, "zone_cache")]
    return models.incident_facts(*args) if labels is None else models.incident_facts(*args, cause_labels=labels)


def _staged(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return models.staged_incidents(_t(spark, base_dir, "incidents_data"))


def _located(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.incident_locations(_t(spark, base_dir, "incidents_coordinates"), _t(spark, base_dir, "zone_cache"))


def _stored(spark: SparkSession, df: DataFrame, path: str, partition_by: str, sort_by: list[str]) -> DataFrame:
    schema = df.schema
    lake.write_clustered(df, path, partition_by, sort_by)
    return lake.read_stored(spark, path, schema)


FACT_SORT = ["incident_cause", "magnitude_of_delay", "country", "city"]


# Models ---------------------------------------------------------------------

def staged_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged incident lake: parsed times, cause and delay labels, first event."""
    return _staged(spark, base_dir)


def incident_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each coordinates row with its cell's cached address."""
    return _located(spark, base_dir)


def incident_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table, stored by start day and sorted by cause, delay class,
    country and city, then read back."""
    path = new_run_dir(spark, "incident_facts")
    return _stored(spark, _facts(spark, base_dir), path, "occurence_date", FACT_SORT)


def analysis_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table with probability of occurrence before length."""
    return models.analysis_table(_facts(spark, base_dir))


def incident_facts_deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts with each incident id once per snapshot date."""
    use_utc(spark)
    return models.incident_facts_deduped(
        _t(spark, base_dir, "incidents_data"), _t(spark, base_dir, "incidents_coordinates"),
        _t(spark, base_dir, "zone_cache"),
    )


# Reports --------------------------------------------------------------------

def country_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily cause matrix per country, stored by start day, sorted by country."""
    daily = reports.daily_matrix(_facts(spark, base_dir), "country")
    path = new_run_dir(spark, "country_daily")
    return _stored(spark, daily, path, "occurence_date", ["country"])


def country_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country and snapshot: sum, rounded mean, max and min of daily totals, per-cause sums."""
    return reports.daily_summary(reports.daily_matrix(_facts(spark, base_dir), "country"), "country")


def cause_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """The country daily matrix as one row per non-empty cause cell."""
    return reports.cause_breakdown(reports.daily_matrix(_facts(spark, base_dir), "country"))


def peak_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten busiest start hours per country and snapshot, ties kept."""
    return reports.peak_hours(_facts(spark, base_dir))


def daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Located incidents per start day from 2025 on, over all countries."""
    return reports.daily_totals(_facts(spark, base_dir), min_year=2025)


def daily_totals_all_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Located incidents per start day over every year."""
    return reports.daily_totals(_facts(spark, base_dir), min_year=None)


def time_between_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean seconds between successive starts per country and month, as text."""
    return reports.time_between_incidents(_facts(spark, base_dir))


def mean_gap_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrounded mean gap per country and month with gap and row counts."""
    return reports.mean_gap_by_month(_facts(spark, base_dir))


def incident_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each located incident with the next start in its country and the seconds to it."""
    return reports.incident_gaps(_facts(spark, base_dir))


def city_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily cause matrix per city name."""
    return reports.daily_matrix(_facts(spark, base_dir), "city")


def city_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city name and snapshot: daily-total statistics and per-cause sums."""
    return reports.daily_summary(reports.daily_matrix(_facts(spark, base_dir), "city"), "city")


def country_daily_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The country daily matrix without its total column."""
    return reports.daily_matrix(_facts(spark, base_dir), "country", with_total=False)


def country_daily_corrected_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The country daily matrix under the corrected label map (code 14 is a broken-down vehicle)."""
    return reports.daily_matrix(_facts(spark, base_dir, CORRECTED_CAUSE_LABELS), "country")


# Quality --------------------------------------------------------------------

def _check_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return {
        "staged_incidents": models.stage_columns(_t(spark, base_dir, "incidents_data")),
        "incident_locations": _located(spark, base_dir),
    }


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offending rows of the six not-null rules."""
    return quality.check_not_null(_check_tables(spark, base_dir))


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids repeated within a snapshot in the staged or located table."""
    return quality.check_unique(_check_tables(spark, base_dir))


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category codes outside their accepted ranges, with counts."""
    return quality.check_accepted_values(models.stage_columns(_t(spark, base_dir, "incidents_data")))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten rule rows per snapshot date with failure counts."""
    t = _check_tables(spark, base_dir)
    return quality.quality_report(t["staged_incidents"], t["incident_locations"])


def invalid_time_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine rows with present-but-invalid feed times: the bad (row,
    field) entries and the clean rows are written apart; the quarantine is
    returned."""
    data = _t(spark, base_dir, "incidents_data")
    root = new_run_dir(spark, "invalid_time_quarantine")
    bad = quality.invalid_times(data)
    lake.write_snapshots(bad, f"{root}/quarantine")
    lake.write_snapshots(quality.rows_with_valid_times(data), f"{root}/clean")
    return spark.read.schema(bad.schema).parquet(f"{root}/quarantine").select(*bad.columns)


# Feed over time ---------------------------------------------------------------

def incident_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per element of each incident's event list."""
    return feed.incident_events(_t(spark, base_dir, "incidents_data"))


def incident_lifecycles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per incident id: first and last snapshot, days seen, rows, least start text."""
    return feed.incident_lifecycles(_t(spark, base_dir, "incidents_data"))


def snapshot_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids new, gone and kept between consecutive snapshots."""
    return feed.snapshot_changes(_t(spark, base_dir, "incidents_data"))


# Zone cache -----------------------------------------------------------------

def cache_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot: rows and cells the zone cache already places."""
    return zones.cache_coverage(_t(spark, base_dir, "incidents_coordinates"), _t(spark, base_dir, "zone_cache"))


def cells_to_geocode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uncached cells, one geocoder request each, with the endpoint to use."""
    return zones.cells_to_geocode(_t(spark, base_dir, "incidents_coordinates"), _t(spark, base_dir, "zone_cache"))


def unknown_cells_axis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells unknown under the per-axis cache test."""
    return zones.unknown_cells_by_axis(_t(spark, base_dir, "incidents_coordinates"), _t(spark, base_dir, "zone_cache"))


def zone_cache_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells cached more than once and how many distinct addresses they hold."""
    return zones.zone_cache_conflicts(_t(spark, base_dir, "zone_cache"))


def reverse_geocode_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each requested cell resolved from recorded geocoder replies."""
    return zones.reverse_geocode_cells(_t(spark, base_dir, "geocoder_replies"))


# Tiles ----------------------------------------------------------------------

def scan_country_boxes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The country box file as typed rows."""
    return scan_country_boxes(_t(spark, base_dir, "box_entries"))


def tile_grid_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per supported country, the grid size and step of its tiling."""
    boxes = tiling.supported_boxes(_t(spark, base_dir, "box_entries"), _t(spark, base_dir, "supported_codes"))
    return tiling.grid_sizes(boxes)


def prepare_tiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every supported country's box cut into request tiles."""
    boxes = tiling.supported_boxes(_t(spark, base_dir, "box_entries"), _t(spark, base_dir, "supported_codes"))
    return tiling.tile_boxes(boxes)


def unboxed_supported_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow-listed codes with no box, never fetched."""
    return tiling.unboxed_supported_codes(_t(spark, base_dir, "box_entries"), _t(spark, base_dir, "supported_codes"))


def scan_tile_list_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tile list with typed bounds, endpoint and request text."""
    return scan_tile_list(_t(spark, base_dir, "tile_list"))


def overlapping_tiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overlapping tile pairs from different countries with the overlap fraction."""
    return tiling.overlapping_tiles(_t(spark, base_dir, "tile_list"))


def overlap_tile_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of tiles joined by chains of overlaps."""
    return tiling.overlap_tile_groups(_t(spark, base_dir, "tile_list"))


def productive_tiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed tiles that ever returned incidents."""
    return tiling.productive_tiles(_t(spark, base_dir, "tile_list"), _landed(spark, base_dir))


# Landing zone -----------------------------------------------------------------

def response_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request outcomes per tile and snapshot."""
    return landings.response_outcomes(_landed(spark, base_dir))


def malformed_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine malformed successful landings apart from the landing zone."""
    bad = landings.malformed_responses(_landed(spark, base_dir))
    path = new_run_dir(spark, "malformed_responses")
    lake.write_snapshots(bad, path)
    return spark.read.schema(bad.schema).parquet(path).select(*bad.columns)


def replayed_landings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Response ids landed more than once and whether the copies agree."""
    return landings.replayed_landings(_landed(spark, base_dir))


def unlocatable_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed incidents whose geometry yields no cell."""
    return landings.unlocatable_incidents(_landed(spark, base_dir))


# Streams over the landing zone -------------------------------------------------

def _landing(base_dir: str) -> str:
    from roadfeed.sources.tables import as_stream_path

    return as_stream_path(table_path(base_dir, "tile_responses"))


def ingest_tile_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landed responses into dated incident and coordinate
    snapshots; return the per-incident cell view that was written."""
    from roadfeed.streaming.landing import LakeLayout, ingest_landings, read_incident_cells

    use_utc(spark)
    layout = LakeLayout(new_run_dir(spark, "ingest_tile_responses"))
    ingest_landings(spark, _landing(base_dir), layout)
    return read_incident_cells(spark, layout)


def stream_snapshot_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running incident and response counts per snapshot and endpoint, from the landing stream."""
    from roadfeed.streaming import counters

    use_utc(spark)
    return counters.stream_snapshot_counts(spark, _landing(base_dir), new_run_dir(spark, "stream_snapshot_counts"))


def late_landings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot date, landings and late landings, from the landing stream."""
    from roadfeed.streaming import counters

    use_utc(spark)
    return counters.late_landings(spark, _landing(base_dir), new_run_dir(spark, "late_landings"))


def stream_daily_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream landings into snapshots, extend the zone cache from the recorded
    geocoder replies and rebuild the daily country matrix of touched dates."""
    from roadfeed.streaming.landing import LakeLayout
    from roadfeed.streaming.refresh import stream_daily_refresh as run

    use_utc(spark)
    layout = LakeLayout(new_run_dir(spark, "stream_daily_refresh"))
    return run(
        spark, _landing(base_dir), layout, _t(spark, base_dir, "geocoder_replies"),
        zone_seed=_t(spark, base_dir, "zone_cache"),
    )


def stream_all_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream landings into snapshots and keep all nine models of the touched
    dates up to date; return each model's size per snapshot date."""
    from roadfeed.streaming.landing import LakeLayout
    from roadfeed.streaming.refresh import stream_all_models as run

    use_utc(spark)
    layout = LakeLayout(new_run_dir(spark, "stream_all_models"))
    return run(
        spark, _landing(base_dir), layout, _t(spark, base_dir, "geocoder_replies"),
        zone_seed=_t(spark, base_dir, "zone_cache"),
    )


def stream_incident_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents opened, changed and closed, each once, from the landing stream."""
    from roadfeed.streaming.changes import stream_incident_changes as run

    use_utc(spark)
    return run(spark, _landing(base_dir), new_run_dir(spark, "stream_incident_changes"))


# Transform, load and cache -------------------------------------------------------

def refresh_zone_cache(spark: SparkSession, base_dir: str) -> DataFrame:
    """The zone cache plus answers for uncached cells, as a new version."""
    from roadfeed.plans.workflow import refresh_zone_cache as run

    return run(
        spark, _t(spark, base_dir, "incidents_coordinates"), _t(spark, base_dir, "zone_cache"),
        _t(spark, base_dir, "geocoder_replies"), new_run_dir(spark, "zone_cache"),
    )


def build_incident_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all nine models; return the stored fact table."""
    from roadfeed.plans.workflow import build_incident_models as run

    use_utc(spark)
    tables = run(
        spark, _t(spark, base_dir, "incidents_data"), _t(spark, base_dir, "incidents_coordinates"),
        _t(spark, base_dir, "zone_cache"), new_run_dir(spark, "models"),
    )
    return tables["incident_facts"]


def load_latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the warehouse source tables with the newest snapshot; return
    the loaded incidents table."""
    from roadfeed.plans.workflow import load_latest_snapshot as run

    loaded = run(
        spark, _t(spark, base_dir, "incidents_data"), _t(spark, base_dir, "incidents_coordinates"),
        _t(spark, base_dir, "zone_cache"), new_run_dir(spark, "warehouse"),
    )
    return loaded["incidents"]


def publish_named_tables(spark: SparkSession, base_dir: str, database: str = "road_incidents") -> DataFrame:
    """Publish the newest snapshot and all nine models as named tables; return the rows in each."""
    from roadfeed.plans.workflow import PUBLISHED_TABLES
    from roadfeed.plans.workflow import publish_named_tables as run
    from roadfeed.sources.catalog import table_sizes

    use_utc(spark)
    run(*_incident_tables(spark, base_dir), database, new_run_dir(spark, "named_tables"))
    return table_sizes(spark, database, PUBLISHED_TABLES)


# Estimates, hotspots and learned views ---------------------------------------------

def approx_distinct_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct ids per country and snapshot."""
    from roadfeed.plans.estimates import approx_distinct_incidents as run

    return run(_located(spark, base_dir))


def approx_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median and 90th percentile delay per country and snapshot."""
    from roadfeed.plans.estimates import approx_delay_quantiles as run

    return run(_facts(spark, base_dir))


def approx_top_roads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty road numbers named by the most rows per snapshot."""
    from roadfeed.plans.estimates import top_roads

    return top_roads(_t(spark, base_dir, "incidents_data"))


def hotspot_cell_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of neighbouring busy cells over the whole history."""
    from roadfeed.plans.hotspots import hotspot_cell_clusters as run

    return run(_t(spark, base_dir, "incidents_coordinates"))


def incident_duration_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted incident durations for recent snapshots from a model trained on earlier ones."""
    from roadfeed.plans.learning import incident_duration_model as run

    use_utc(spark)
    return run(_t(spark, base_dir, "incidents_data"))


def daily_count_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day forecast of located incidents per country, from the daily
    country matrix of every snapshot."""
    from roadfeed.plans.learning import country_day_series
    from roadfeed.plans.learning import daily_count_forecast as run

    daily = reports.daily_matrix(_facts(spark, base_dir), "country")
    return run(country_day_series(daily))


def tile_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents per listed tile, per day and per unit area."""
    return tiling.tile_yield(_t(spark, base_dir, "tile_list"), _landed(spark, base_dir))


def geocoder_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    """New uncached cells per snapshot date and the geocoding time they need."""
    return zones.geocoder_budget(_t(spark, base_dir, "incidents_coordinates"), _t(spark, base_dir, "zone_cache"))


def incident_duration_by_cause(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duration of incidents per snapshot, cause and delay class."""
    from roadfeed.plans.estimates import incident_duration_by_cause as run

    return run(_t(spark, base_dir, "incidents_data"))


def _incident_tables(spark: SparkSession, base_dir: str) -> list[DataFrame]:
    return [_t(spark, base_dir, name) for name in ("incidents_data", "incidents_coordinates", "zone_cache")]


def active_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents open at once per country and day, with the peak and its time."""
    return periods.active_incidents(*_incident_tables(spark, base_dir))


def road_closure_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds each road was closed per month, overlapping closures once."""
    return periods.road_closure_time(*_incident_tables(spark, base_dir))


def rerun_snapshot_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents of each tile's newest answer per day, stored in place of older ones."""
    return reruns.rerun_snapshot_days(_landed(spark, base_dir), new_run_dir(spark, "reruns"))


# Distances, gaps and history ---------------------------------------------------------

def jams_after_accidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jams that began within 10 km of an accident, up to two hours after it."""
    return proximity.jams_after_accidents(_landed(spark, base_dir))


def country_by_nearest_cell(spark: SparkSession, base_dir: str) -> DataFrame:
    """The country of the nearest cached cell for each cell not geocoded yet."""
    return proximity.country_by_nearest_cell(_t(spark, base_dir, "incidents_coordinates"), _t(spark, base_dir, "zone_cache"))


def build_tile_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The grid's tiles with known incidents, stored as the tile_list table of a new tables folder."""
    tiles = tiling.build_tile_list(prepare_tiles(spark, base_dir), _t(spark, base_dir, "incidents_coordinates")).checkpoint()
    lake.write_table(tiles.select("tile_id", "country", "bbox", "server"), table_path(new_run_dir(spark, "built_tiles"), "tile_list"))
    return tiles


def fill_missed_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents missing from a day only because their tiles' requests failed, stored apart as last reported."""
    return repairs.fill_missed_snapshots(_landed(spark, base_dir), new_run_dir(spark, "restored"))


def incident_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per incident over the stored snapshots and the landing zone."""
    stored = history.stored_sightings(_t(spark, base_dir, "incidents_data"), _t(spark, base_dir, "incidents_coordinates"))
    return history.incident_register(stored.unionByName(history.landed_sightings(_landed(spark, base_dir))), _t(spark, base_dir, "zone_cache"))


def incident_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each incident's reported state as validity periods, stored so that later snapshots can be added."""
    stored = history.IncidentHistory(spark, new_run_dir(spark, "incident_history"))
    stored.build(_t(spark, base_dir, "incidents_data"))
    return stored.periods()


def split_oversized_tiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed tiles cut into strips that the incident API accepts, stored as the tile_list table of a new tables folder."""
    strips = tiling.split_oversized_tiles(_t(spark, base_dir, "tile_list"))
    lake.write_table(tiling.as_tile_list(strips), table_path(new_run_dir(spark, "split_tiles"), "tile_list"))
    return strips


def dashboard_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents and incident days for every filter on month, country, cause and delay class."""
    use_utc(spark)
    return dashboard.dashboard_totals(*_incident_tables(spark, base_dir))


def affected_road_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kilometres of road that incidents affected in each cell, along their whole course."""
    return road_map.affected_road_map(_landed(spark, base_dir))
