"""Category codes to labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadfeed.schemas import CAUSE_LABELS, DELAY_LABELS


def map_codes(code: Column, labels: Mapping[int, str]) -> Column:
    """A ``CASE`` over the codes of ``labels``; any other code gives null."""
    out = None
    for key, label in labels.items():
        out = F.when(code == F.lit(key), F.lit(label)) if out is None else out.when(code == F.lit(key), F.lit(label))
    return out if out is not None else F.lit(None).cast("string")


def label_cause(icon_category: Column, labels: Mapping[int, str] = CAUSE_LABELS) -> Column:
    """Icon category to incident cause."""
    return map_codes(icon_category, labels)


def label_delay(delay_category: Column) -> Column:
    """Magnitude-of-delay code to its label."""
    return map_codes(delay_category, DELAY_LABELS)
