"""Session settings and the shared folder jobs write into.

Jobs that persist tables, stream checkpoints or cut lineage write below the
folder named by ``spark.checkpoint.dir``: on a cluster that setting names
shared storage every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are written for: UTC calendar parts, and
# adaptive execution that coalesces small shuffle partitions, splits skewed
# join partitions and turns a join into a broadcast only when a side's
# measured size is small.
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}

# Cluster settings to give at launch: no speculative copies of the request
# stages, which call web APIs.
LAUNCH_CONF = {
    "spark.speculation": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs are written for."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, as the session sees it."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    active = spark.sparkContext.getCheckpointDir()
    if active:
        return active.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
    )


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, below the shared folder."""
    return f"{shared_dir(spark)}/roadfeed/{name}-{uuid.uuid4().hex[:12]}"


def use_utc(spark: SparkSession) -> None:
    """Calendar parts of start times are taken in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
