"""Strict reading of JSON text.

Spark's JSON reader stops at the end of the first value, so text behind it
goes unnoticed, and blank text counts as no record. Each text is therefore
read as the first element of a list that ends in a marker: the marker is only
found where the text is one whole value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _marked(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(',{"_end":true}]'))


def with_json(rows: DataFrame, text: str, fields: str, name: str) -> DataFrame:
    """Add ``name``: a struct of ``value`` (the fields of the JSON object in
    column ``text``, null fields where it lacks them) and ``valid`` (the text
    is one whole JSON value, of any kind; false for null).

    The text is parsed in a generator, through which Spark pushes no filter,
    so each text is parsed once however often the result is used.
    """
    listed = F.from_json(_marked(F.col(text)), f"array<struct<{fields}, _end boolean>>")
    parsed = rows.select("*", F.explode(F.array(listed)).alias("_listed"))
    # Values other than objects don't fit the fields; they are rare, so only they are read again.
    other = F.try_variant_get(F.try_parse_json(_marked(F.col(text))), "$[1]._end", "boolean")
    valid = F.coalesce(F.get("_listed", F.lit(1))["_end"], other, F.lit(False))
    value = F.when(valid, F.get("_listed", F.lit(0)))
    return parsed.withColumn(name, F.struct(value.alias("value"), valid.alias("valid"))).drop("_listed")
