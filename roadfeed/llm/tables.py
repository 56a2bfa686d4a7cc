"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfeed.session import new_run_dir


#: Spark's setting to remove the shuffle files of a query as soon as it ends.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows below ``spark.checkpoint.dir`` and read them back.

    Later steps start from the files: work is not repeated, and a lost
    executor costs only its running tasks. Nothing reads the write's shuffle
    files again, so they go at once and don't add up over the steps of a job.
    """
    spark = rows.sparkSession
    path = f"{new_run_dir(spark, name)}/rows"
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(rows.schema).parquet(path)


def sent_if_small(ids: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Ask for a broadcast of a written id column of at most ``most_rows``; Spark shuffles both sides beyond that."""
    return F.broadcast(ids) if ids.count() <= most_rows else ids
