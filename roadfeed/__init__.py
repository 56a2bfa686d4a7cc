"""Spark jobs for a daily feed of geolocated road incidents.

The package turns tiled web-API responses into typed incident snapshots,
places every incident through an incrementally maintained geocoder cache,
checks data quality and builds the incident fact table and its reports.
Every step is a DataFrame function; the ``jobs`` module wires them to
tables on disk.
"""

__all__ = ["schemas", "session"]
