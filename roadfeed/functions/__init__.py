"""Column expressions: pure ``pyspark.sql.functions`` compositions that stay
inside whole-stage code generation."""

from roadfeed.functions.geometry import cell_of, normalize_vertices, round2, vertex_count
from roadfeed.functions.labels import label_cause, label_delay, map_codes
from roadfeed.functions.times import calendar_parts, is_feed_time, parse_feed_time

__all__ = [
    "calendar_parts", "cell_of", "is_feed_time", "label_cause", "label_delay",
    "map_codes", "normalize_vertices", "parse_feed_time", "round2", "vertex_count",
]
