"""Left joins in which null keys don't gather in one task.

A null key matches nothing, yet a sort-merge join sends every null-keyed row
to the same partition. Such rows get a salt from their other columns as one
more join key, so they spread over all partitions in the same single join.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_on_keys(
    left: DataFrame, right: DataFrame, keys: list[str], right_columns: list[str]
) -> DataFrame:
    """``left`` left-joined to ``right`` on equal, non-null ``keys``; output
    is every left column followed by ``right_columns``."""
    lacks_key = reduce(or_, [F.col(k).isNull() for k in keys])
    plain = [name for name, kind in left.dtypes if "map<" not in kind and "variant" not in kind]
    salted = left.withColumn("_salt", F.when(lacks_key, F.xxhash64(*plain)).otherwise(F.lit(0)))
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], F.lit(0).cast("bigint").alias("_rk_salt"), *right_columns)
    same = reduce(and_, [F.col(k) == F.col(f"_rk_{k}") for k in keys])
    return salted.join(r, same & (F.col("_salt") == F.col("_rk_salt")), "left").drop(
        "_salt", "_rk_salt", *[f"_rk_{k}" for k in keys]
    )
