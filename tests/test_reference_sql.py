"""Every job with an exactly stated result against its DuckDB reference SQL,
on the small tables and on the odd tables (nulls, repeats, dirty text)."""

import pytest

from roadfeed import jobs
from roadfeed.plans.reference_sql import BY_JOB
from tests.compare import duckdb_rows, same_rows, spark_rows

JOB_FUNCTIONS = {
    "scan_country_boxes": jobs.scan_country_boxes_job,
    "scan_tile_list": jobs.scan_tile_list_job,
}


def job_for(name):
    return JOB_FUNCTIONS.get(name) or getattr(jobs, name)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_reference_sql(spark, data_root, dataset, name):
    base = f"{data_root}/{dataset}"
    df = job_for(name)(spark, base)
    cols, expected = duckdb_rows(base, BY_JOB[name])
    assert df.columns == cols
    problem = same_rows(spark_rows(df), expected)
    assert problem is None, problem
