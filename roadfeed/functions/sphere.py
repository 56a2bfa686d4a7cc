"""Distances on a sphere with the earth's mean radius."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def distance_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Great-circle distance in km between two points given in degrees; any longitude is taken modulo 360."""
    across = F.sin(F.radians(lon_b - lon_a) / 2)
    up = F.sin(F.radians(lat_b - lat_a) / 2)
    chord = up * up + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * across * across
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
