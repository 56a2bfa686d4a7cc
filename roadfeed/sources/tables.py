"""Reading the feed's tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadfeed.schemas import TABLES

# Tables that gain columns over time: a refresh adds one per new address key.
GROWING_TABLES = {"zone_cache"}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of ``base_dir`` as ``<name>.parquet``, with its declared schema
    when it has one, so column pruning and filters reach the Parquet scan. A
    growing table keeps its further columns too."""
    path = table_path(base_dir, name)
    if name not in TABLES:
        return spark.read.parquet(path)
    schema = TABLES[name]
    if name in GROWING_TABLES:
        declared = {column.lower() for column in schema.fieldNames()}
        stored = spark.read.option("mergeSchema", "true").parquet(path).schema
        schema = T.StructType(schema.fields + [f for f in stored.fields if f.name.lower() not in declared])
    return spark.read.schema(schema).parquet(path)


def as_stream_path(path: str) -> str:
    """A path the file stream source accepts: folders and globs pass through;
    a single file becomes a glob matching just that file."""
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        return f"{path[:-1]}[{path[-1]}]"
    return path
