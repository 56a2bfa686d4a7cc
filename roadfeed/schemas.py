"""Declared schemas, label maps and column lists shared by the jobs.

Declaring every input schema keeps an empty or all-null snapshot from
changing a column's type between runs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Incident causes in icon-category order (code 0 first); also the order of
# the per-cause count columns in every daily matrix.
CAUSES = [
    "unknown", "accident", "fog", "dangerousconditions", "rain", "ice", "jam",
    "lane_closed", "road_closed", "road_works", "wind", "flooding",
    "broken_down_vehicle",
]

# Icon category code -> cause: the default map, which labels code 12 (not 14)
# as a broken-down vehicle.
CAUSE_LABELS = {code: name for code, name in enumerate(CAUSES)}

# The corrected map: code 12 is unused and 14 is a broken-down vehicle.
CORRECTED_CAUSE_LABELS = {code: name for code, name in enumerate(CAUSES[:12])}
CORRECTED_CAUSE_LABELS[14] = "broken_down_vehicle"

# Magnitude-of-delay code -> label.
DELAY_LABELS = {0: "unknown", 1: "minor", 2: "moderate", 3: "major", 4: "undefined"}

# Accepted values of the two category codes.
ACCEPTED_ICON_CATEGORIES = list(range(0, 15))
ACCEPTED_DELAY_CATEGORIES = list(range(0, 5))

# Address fields every zone table carries, in column order.
ADDRESS_FIELDS = [
    "country_code", "country", "county", "state_district", "state",
    "municipality", "city", "town", "village", "postcode",
]
# Further address keys the cache already holds.
EXTRA_ADDRESS_FIELDS = ["suburb", "city_district"]

EVENT = T.StructType([
    T.StructField("description", T.StringType()),
    T.StructField("code", T.LongType()),
    T.StructField("iconCategory", T.LongType()),
])

TMC = T.StructType([
    T.StructField("countryCode", T.StringType()),
    T.StructField("tableNumber", T.StringType()),
    T.StructField("tableVersion", T.StringType()),
    T.StructField("direction", T.StringType()),
])

# The 16 incident properties the fetcher asks the incident API for.
PROPERTIES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("iconCategory", T.LongType()),
    T.StructField("magnitudeOfDelay", T.LongType()),
    T.StructField("events", T.ArrayType(EVENT)),
    T.StructField("startTime", T.StringType()),
    T.StructField("endTime", T.StringType()),
    T.StructField("from", T.StringType()),
    T.StructField("to", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("delay", T.LongType()),
    T.StructField("roadNumbers", T.ArrayType(T.StringType())),
    T.StructField("timeValidity", T.StringType()),
    T.StructField("probabilityOfOccurrence", T.StringType()),
    T.StructField("numberOfReports", T.LongType()),
    T.StructField("lastReportTime", T.StringType()),
    T.StructField("tmc", TMC),
])

# One element of a response's incidents list. The geometry coordinates are
# kept as JSON text because they are either a point or a list of points.
INCIDENT = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])),
    T.StructField("properties", PROPERTIES),
])

INCIDENTS_DATA = T.StructType(
    PROPERTIES.fields + [
        T.StructField("server", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)

INCIDENTS_COORDINATES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("server", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("snapshot_date", T.DateType()),
])

ZONES = T.StructType(
    [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]
    + [T.StructField(f, T.StringType()) for f in ADDRESS_FIELDS + EXTRA_ADDRESS_FIELDS]
)

TILE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("tile_id", T.StringType()),
    T.StructField("server", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("status", T.LongType()),
    T.StructField("attempts", T.LongType()),
    T.StructField("body", T.StringType()),
])

GEOCODER_REPLIES = T.StructType([
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("server", T.StringType()),
    T.StructField("status", T.LongType()),
    T.StructField("attempts", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("replied_at", T.TimestampType()),
])

TILE_LIST = T.StructType([
    T.StructField("tile_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("bbox", T.StringType()),
    T.StructField("server", T.StringType()),
])

BOX_ENTRIES = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("entry", T.StringType()),
])

SUPPORTED_CODES = T.StructType([T.StructField("code", T.StringType())])

# Every input table by name.
TABLES = {
    "incidents_data": INCIDENTS_DATA,
    "incidents_coordinates": INCIDENTS_COORDINATES,
    "zone_cache": ZONES,
    "tile_responses": TILE_RESPONSES,
    "geocoder_replies": GEOCODER_REPLIES,
    "tile_list": TILE_LIST,
    "box_entries": BOX_ENTRIES,
    "supported_codes": SUPPORTED_CODES,
}

# Per-incident view of ingested landings.
INCIDENT_CELLS = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("pos", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("server", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("icon_category", T.LongType()),
    T.StructField("start_time_text", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

# Outcome counts of the landings of one snapshot date.
DATE_OUTCOMES = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("responses", T.LongType()),
    T.StructField("ok", T.LongType()),
    T.StructField("malformed", T.LongType()),
    T.StructField("rate_limited", T.LongType()),
    T.StructField("failed", T.LongType()),
])

# The daily cause matrix per country.
COUNTRY_DAILY = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("total_incidents", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("occurence_date", T.DateType()),
    ]
    + [T.StructField(c, T.LongType()) for c in CAUSES]
)
