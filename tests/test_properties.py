"""Properties: results do not depend on how rows are partitioned, and the
component operator agrees with a brute-force search on random graphs."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadfeed import jobs
from roadfeed.operators.components import connected_components, star_forest
from tests.compare import same_rows, spark_rows


@pytest.mark.parametrize("name", ["country_daily_causes", "time_between_incidents", "quality_report", "response_outcomes"])
def test_results_do_not_depend_on_partitioning(spark, data_root, name):
    base = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(getattr(jobs, name)(spark, base))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(getattr(jobs, name)(spark, base))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert same_rows(one, many) is None


def _brute(n, edges):
    adj = {v: set() for v in range(n)}
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    label = {}
    for v in range(n):
        if v in label:
            continue
        seen, stack = {v}, [v]
        while stack:
            for w in adj[stack.pop()]:
                if w not in seen:
                    seen.add(w)
                    stack.append(w)
        for w in seen:
            label[w] = min(seen)
    return label


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(1, 40).flatmap(lambda n: st.tuples(
    st.just(n), st.lists(st.tuples(st.integers(0, n - 1), st.integers(0, n - 1)), max_size=60))))
def test_components_match_brute_force(spark, graph):
    n, edges = graph
    vertices = spark.createDataFrame([(v,) for v in range(n)], "id long")
    edge_df = spark.createDataFrame(edges or [(0, 0)], "src long, dst long")
    got = {r["id"]: r["component"] for r in connected_components(vertices, edge_df).collect()}
    assert got == _brute(n, edges)


def test_long_bent_chain_settles_in_few_rounds(spark):
    """Two arms of 300 vertices each, whose ids fall towards the far ends."""
    arms = [(i + 2, i) for i in range(598)] + [(599, 598)]
    forest, rounds = star_forest(spark.createDataFrame(arms, "high long, low long"))
    assert {(r["high"], r["low"]) for r in forest.collect()} == {(v, 0) for v in range(1, 600)}
    assert rounds < 20


def test_laws_between_jobs(spark, data_root):
    from pyspark.sql import functions as F

    from roadfeed.plans import reports

    base = f"{data_root}/odd"
    tiles = {r["country"]: r["count"] for r in jobs.prepare_tiles(spark, base).groupBy("country").count().collect()}
    sizes = {r["country"]: r["tiles"] for r in jobs.tile_grid_sizes(spark, base).collect()}
    assert tiles == sizes

    outcomes = jobs.response_outcomes(spark, base)
    assert outcomes.where(F.col("ok") + F.col("malformed") + F.col("rate_limited") + F.col("failed") != F.col("requests")).isEmpty()

    facts = jobs._facts(spark, base)
    daily = reports.daily_matrix(facts)
    causes = reports.cause_breakdown(daily).groupBy("snapshot_date", "country", "occurence_date").agg(F.sum("incident_count").alias("s"))
    uncaused = facts.where(F.col("country").isNotNull() & F.col("incident_cause").isNull()).groupBy(
        "snapshot_date", "country", "occurence_date").agg(F.count(F.lit(1)).alias("u"))
    keys = ["snapshot_date", "country", "occurence_date"]

    def null_safe(left, right):
        return [left[k].eqNullSafe(right[k]) for k in keys]

    with_causes = daily.join(causes, null_safe(daily, causes), "left").select(daily["*"], "s")
    joined = with_causes.join(uncaused, null_safe(with_causes, uncaused), "left").select(with_causes["*"], "u")
    mismatch = joined.where(F.coalesce("s", F.lit(0)) + F.coalesce("u", F.lit(0)) != F.col("total_incidents"))
    assert mismatch.isEmpty()
