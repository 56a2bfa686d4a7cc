"""Reference SQL for the jobs whose result can be stated exactly, written for
DuckDB over the feed's tables registered as views under their own names.

These are deliberately plain, row-level forms (a lateral unnest with
row_number for the first event, a per-row lead for gaps, per-cause counts
from filtered aggregates) so that they check the distributed Spark forms
independently. The tests compare each job with its SQL.
"""

from __future__ import annotations

_CAUSE_CASE = """CASE iconCategory
      WHEN 0 THEN 'unknown' WHEN 1 THEN 'accident' WHEN 2 THEN 'fog'
      WHEN 3 THEN 'dangerousconditions' WHEN 4 THEN 'rain' WHEN 5 THEN 'ice'
      WHEN 6 THEN 'jam' WHEN 7 THEN 'lane_closed' WHEN 8 THEN 'road_closed'
      WHEN 9 THEN 'road_works' WHEN 10 THEN 'wind' WHEN 11 THEN 'flooding'
      WHEN 12 THEN 'broken_down_vehicle' END"""

_CORRECTED_CAUSE_CASE = """CASE iconCategory
      WHEN 0 THEN 'unknown' WHEN 1 THEN 'accident' WHEN 2 THEN 'fog'
      WHEN 3 THEN 'dangerousconditions' WHEN 4 THEN 'rain' WHEN 5 THEN 'ice'
      WHEN 6 THEN 'jam' WHEN 7 THEN 'lane_closed' WHEN 8 THEN 'road_closed'
      WHEN 9 THEN 'road_works' WHEN 10 THEN 'wind' WHEN 11 THEN 'flooding'
      WHEN 14 THEN 'broken_down_vehicle' END"""

_CAUSES = [
    "unknown", "accident", "fog", "dangerousconditions", "rain", "ice", "jam",
    "lane_closed", "road_closed", "road_works", "wind", "flooding", "broken_down_vehicle",
]


def _feed_time(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
        f"THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%SZ') END"
    )


def _staged_cols(cause_case: str) -> str:
    return f"""snapshot_date, id,
    {_feed_time('startTime')} AS start_time,
    {_feed_time('endTime')} AS end_time,
    {_feed_time('lastReportTime')} AS last_report_time,
    length, delay, probabilityOfOccurrence AS probability_of_occurence,
    iconCategory AS icon_category,
    {cause_case} AS incident_cause,
    magnitudeOfDelay AS delay_category,
    CASE magnitudeOfDelay WHEN 0 THEN 'unknown' WHEN 1 THEN 'minor' WHEN 2 THEN 'moderate'
      WHEN 3 THEN 'major' WHEN 4 THEN 'undefined' END AS magnitude_of_delay,
    numberOfReports AS number_of_reports"""


_LOCATED = """located AS (
  SELECT c.snapshot_date, c.id, c.lon, c.lat, z.country_code, z.country, z.county,
         z.state_district, z.state, z.municipality, z.city, z.town, z.village, z.postcode
  FROM incidents_coordinates c LEFT JOIN zone_cache z ON c.lon = z.lon AND c.lat = z.lat
)"""


def _facts_ctes(cause_case: str = _CAUSE_CASE) -> str:
    return f"""staged AS (SELECT {_staged_cols(cause_case)} FROM incidents_data),
{_LOCATED},
facts AS (
  SELECT s.snapshot_date, s.start_time, s.end_time,
         CAST(s.start_time AS DATE) AS occurence_date,
         CAST(year(s.start_time) AS BIGINT) AS occurence_year,
         CAST(month(s.start_time) AS BIGINT) AS occurence_month,
         CAST(hour(s.start_time) AS BIGINT) AS occurence_hour,
         s.length, s.delay, s.incident_cause, s.magnitude_of_delay, s.probability_of_occurence,
         l.city, l.country
  FROM staged s JOIN located l ON s.snapshot_date = l.snapshot_date AND s.id = l.id
)"""


def _cause_counts(indent: str = "  ") -> str:
    return ",\n".join(
        f"{indent}CAST(NULLIF(count(*) FILTER (WHERE incident_cause = '{c}'), 0) AS BIGINT) AS {c}"
        for c in _CAUSES
    )


def _daily(level: str, with_total: bool = True) -> str:
    total = "CAST(count(*) AS BIGINT) AS total_incidents, " if with_total else ""
    return f"""SELECT snapshot_date, {total}{level}, occurence_date,
{_cause_counts()}
FROM facts WHERE {level} IS NOT NULL
GROUP BY snapshot_date, {level}, occurence_date"""


def _summary(level: str) -> str:
    sums = ",\n".join(f"  CAST(sum({c}) AS BIGINT) AS {c}" for c in _CAUSES)
    return f"""SELECT snapshot_date, {level}, CAST(sum(total_incidents) AS BIGINT) AS total_incidents,
  (sum(total_incidents) * 200 + count(*)) // (2 * count(*)) / 100.0 AS avg_incidents_per_day,
  CAST(max(total_incidents) AS BIGINT) AS max_incidents_per_day,
  CAST(min(total_incidents) AS BIGINT) AS min_incidents_per_day,
{sums}
FROM daily GROUP BY snapshot_date, {level}"""


STAGED_INCIDENTS = f"""WITH ev AS (
  SELECT snapshot_date, id, generate_subscripts(events, 1) - 1 AS pos, unnest(events) AS e
  FROM incidents_data WHERE id IS NOT NULL
), first_ev AS (
  SELECT snapshot_date, id, code, description FROM (
    SELECT snapshot_date, id, e.code AS code, e.description AS description,
           row_number() OVER (PARTITION BY snapshot_date, id
                              ORDER BY pos, e.code NULLS LAST, e.description NULLS LAST) AS rn
    FROM ev) WHERE rn = 1
), staged AS (SELECT {_staged_cols(_CAUSE_CASE)} FROM incidents_data)
SELECT s.*, f.code, f.description
FROM staged s LEFT JOIN first_ev f ON s.snapshot_date = f.snapshot_date AND s.id = f.id"""

INCIDENT_LOCATIONS = f"""WITH {_LOCATED}
SELECT * FROM located"""

INCIDENT_FACTS = f"""WITH {_facts_ctes()}
SELECT * FROM facts"""

ANALYSIS_TABLE = f"""WITH {_facts_ctes()}
SELECT snapshot_date, start_time, end_time, occurence_date, occurence_year, occurence_month,
       occurence_hour, probability_of_occurence, length, delay, incident_cause,
       magnitude_of_delay, city, country
FROM facts"""

COUNTRY_DAILY = f"""WITH {_facts_ctes()}
{_daily('country')}"""

COUNTRY_DAILY_CAUSES = f"""WITH {_facts_ctes()}
{_daily('country', with_total=False)}"""

COUNTRY_DAILY_CORRECTED_CAUSES = f"""WITH {_facts_ctes(_CORRECTED_CAUSE_CASE)}
{_daily('country')}"""

CITY_DAILY = f"""WITH {_facts_ctes()}
{_daily('city')}"""

COUNTRY_SUMMARY = f"""WITH {_facts_ctes()}, daily AS (
{_daily('country')}
)
{_summary('country')}"""

CITY_SUMMARY = f"""WITH {_facts_ctes()}, daily AS (
{_daily('city')}
)
{_summary('city')}"""

CAUSE_BREAKDOWN = f"""WITH {_facts_ctes()}, daily AS (
{_daily('country')}
)
SELECT snapshot_date, country, occurence_date, cause, incident_count
FROM daily UNPIVOT (incident_count FOR cause IN ({', '.join(_CAUSES)}))
WHERE incident_count IS NOT NULL"""

PEAK_HOURS = f"""WITH {_facts_ctes()}, hourly AS (
  SELECT snapshot_date, country, occurence_hour, CAST(count(*) AS BIGINT) AS total_incidents
  FROM facts WHERE country IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY snapshot_date, country
                                    ORDER BY total_incidents DESC) AS BIGINT) AS hour_rank
  FROM hourly
)
SELECT * FROM ranked WHERE hour_rank <= 10"""

DAILY_TOTALS = f"""WITH {_facts_ctes()}
SELECT snapshot_date, occurence_date, CAST(count(*) AS BIGINT) AS total_incidents
FROM facts WHERE country IS NOT NULL AND occurence_year >= 2025
GROUP BY snapshot_date, occurence_date"""

DAILY_TOTALS_ALL_YEARS = f"""WITH {_facts_ctes()}
SELECT snapshot_date, occurence_date, CAST(count(*) AS BIGINT) AS total_incidents
FROM facts WHERE country IS NOT NULL
GROUP BY snapshot_date, occurence_date"""

_GAPS = f"""{_facts_ctes()}, gaps AS (
  SELECT snapshot_date, country, city, start_time, occurence_year, occurence_month,
         CASE WHEN start_time IS NOT NULL THEN
           lead(start_time) OVER (PARTITION BY snapshot_date, country ORDER BY start_time NULLS FIRST)
         END AS following_incident
  FROM facts WHERE city IS NOT NULL
), gap_seconds AS (
  SELECT *, date_diff('second', start_time, following_incident) AS gap FROM gaps
)"""

TIME_BETWEEN_INCIDENTS = f"""WITH {_GAPS}, monthly AS (
  SELECT snapshot_date, country, occurence_year, occurence_month,
         sum(gap) AS s, count(gap) AS n
  FROM gap_seconds WHERE country IS NOT NULL AND occurence_year >= 2025
  GROUP BY ALL
)
SELECT snapshot_date, country, occurence_year, occurence_month,
       make_date(CAST(occurence_year AS INTEGER), CAST(occurence_month AS INTEGER), 1) AS day,
       CASE WHEN n > 0 THEN
         CAST((s * 200 + n) // (2 * n) // 100 AS VARCHAR) || '.' ||
         lpad(CAST((s * 200 + n) // (2 * n) % 100 AS VARCHAR), 2, '0') || ' s'
       END AS avg_time_between_incidents
FROM monthly"""

MEAN_GAP_BY_MONTH = f"""WITH {_GAPS}
SELECT snapshot_date, country, occurence_year, occurence_month,
       avg(gap) AS mean_gap_seconds, CAST(count(gap) AS BIGINT) AS gaps,
       CAST(count(*) AS BIGINT) AS incidents
FROM gap_seconds WHERE country IS NOT NULL AND occurence_year IS NOT NULL
GROUP BY ALL"""

CHECK_NOT_NULL = f"""WITH staged AS (SELECT {_staged_cols(_CAUSE_CASE)} FROM incidents_data), {_LOCATED}
SELECT 'incident_locations' AS table_name, 'id' AS column_name, snapshot_date, id FROM located WHERE id IS NULL
UNION ALL SELECT 'incident_locations', 'lon', snapshot_date, id FROM located WHERE lon IS NULL
UNION ALL SELECT 'incident_locations', 'lat', snapshot_date, id FROM located WHERE lat IS NULL
UNION ALL SELECT 'staged_incidents', 'id', snapshot_date, id FROM staged WHERE id IS NULL
UNION ALL SELECT 'staged_incidents', 'icon_category', snapshot_date, id FROM staged WHERE icon_category IS NULL
UNION ALL SELECT 'staged_incidents', 'delay_category', snapshot_date, id FROM staged WHERE delay_category IS NULL"""

CHECK_UNIQUE = f"""WITH staged AS (SELECT {_staged_cols(_CAUSE_CASE)} FROM incidents_data), {_LOCATED}
SELECT 'staged_incidents' AS table_name, snapshot_date, id, CAST(count(*) AS BIGINT) AS n
FROM staged WHERE id IS NOT NULL GROUP BY snapshot_date, id HAVING count(*) > 1
UNION ALL
SELECT 'incident_locations', snapshot_date, id, CAST(count(*) AS BIGINT)
FROM located WHERE id IS NOT NULL GROUP BY snapshot_date, id HAVING count(*) > 1"""

CHECK_ACCEPTED_VALUES = """SELECT snapshot_date, 'icon_category' AS column_name, iconCategory AS value,
       CAST(count(*) AS BIGINT) AS n
FROM incidents_data WHERE iconCategory IS NOT NULL AND iconCategory NOT BETWEEN 0 AND 14
GROUP BY ALL
UNION ALL
SELECT snapshot_date, 'delay_category', magnitudeOfDelay, CAST(count(*) AS BIGINT)
FROM incidents_data WHERE magnitudeOfDelay IS NOT NULL AND magnitudeOfDelay NOT BETWEEN 0 AND 4
GROUP BY ALL"""

QUALITY_REPORT = f"""WITH staged AS (SELECT {_staged_cols(_CAUSE_CASE)} FROM incidents_data), {_LOCATED},
dates AS (SELECT snapshot_date FROM staged UNION SELECT snapshot_date FROM located),
rules AS (
  SELECT * FROM (VALUES
    ('incident_locations', 'id', 'not_null'), ('incident_locations', 'lon', 'not_null'),
    ('incident_locations', 'lat', 'not_null'), ('staged_incidents', 'id', 'not_null'),
    ('staged_incidents', 'icon_category', 'not_null'), ('staged_incidents', 'delay_category', 'not_null'),
    ('staged_incidents', 'id', 'unique'), ('incident_locations', 'id', 'unique'),
    ('staged_incidents', 'icon_category', 'accepted_values'),
    ('staged_incidents', 'delay_category', 'accepted_values')) t(table_name, column_name, "check")
),
fails AS (
  SELECT snapshot_date, 'incident_locations' AS table_name, 'id' AS column_name, 'not_null' AS "check", count(*) AS failures FROM located WHERE id IS NULL GROUP BY ALL
  UNION ALL SELECT snapshot_date, 'incident_locations', 'lon', 'not_null', count(*) FROM located WHERE lon IS NULL GROUP BY ALL
  UNION ALL SELECT snapshot_date, 'incident_locations', 'lat', 'not_null', count(*) FROM located WHERE lat IS NULL GROUP BY ALL
  UNION ALL SELECT snapshot_date, 'staged_incidents', 'id', 'not_null', count(*) FROM staged WHERE id IS NULL GROUP BY ALL
  UNION ALL SELECT snapshot_date, 'staged_incidents', 'icon_category', 'not_null', count(*) FROM staged WHERE icon_category IS NULL GROUP BY ALL
  UNION ALL SELECT snapshot_date, 'staged_incidents', 'delay_category', 'not_null', count(*) FROM staged WHERE delay_category IS NULL GROUP BY ALL
  UNION ALL SELECT snapshot_date, 'staged_incidents', 'id', 'unique', count(*) FROM
    (SELECT snapshot_date, id FROM staged WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL
  UNION ALL SELECT snapshot_date, 'incident_locations', 'id', 'unique', count(*) FROM
    (SELECT snapshot_date, id FROM located WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL
  UNION ALL SELECT snapshot_date, 'staged_incidents', 'icon_category', 'accepted_values', count(DISTINCT icon_category)
    FROM staged WHERE icon_category NOT BETWEEN 0 AND 14 GROUP BY ALL
  UNION ALL SELECT snapshot_date, 'staged_incidents', 'delay_category', 'accepted_values', count(DISTINCT delay_category)
    FROM staged WHERE delay_category NOT BETWEEN 0 AND 4 GROUP BY ALL
)
SELECT d.snapshot_date, r.table_name, r.column_name, r."check", 'warn' AS severity,
       CAST(coalesce(f.failures, 0) AS BIGINT) AS failures
FROM dates d, rules r
LEFT JOIN fails f ON f.snapshot_date = d.snapshot_date AND f.table_name = r.table_name
  AND f.column_name = r.column_name AND f."check" = r."check\""""

_VALID = "regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') AND try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL"

INVALID_TIME_QUARANTINE = "\nUNION ALL\n".join(
    f"SELECT snapshot_date, id, '{f}' AS field, {f} AS bad_text FROM incidents_data "
    f"WHERE {f} IS NOT NULL AND NOT coalesce({_VALID.format(c=f)}, false)"
    for f in ["startTime", "endTime", "lastReportTime"]
)

INCIDENT_EVENTS = """SELECT snapshot_date, id, CAST(pos AS BIGINT) AS pos, e.code AS code,
       e.description AS description, e.iconCategory AS event_icon_category
FROM (SELECT snapshot_date, id, generate_subscripts(events, 1) - 1 AS pos, unnest(events) AS e
      FROM incidents_data)"""

INCIDENT_LIFECYCLES = """SELECT id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       CAST(count(DISTINCT snapshot_date) AS BIGINT) AS days_seen, CAST(count(*) AS BIGINT) AS rows,
       min(startTime) AS first_start_text
FROM incidents_data WHERE id IS NOT NULL GROUP BY id"""

SNAPSHOT_CHANGES = """WITH ids AS (SELECT DISTINCT snapshot_date, id FROM incidents_data WHERE id IS NOT NULL),
days AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
         FROM (SELECT DISTINCT snapshot_date FROM incidents_data WHERE snapshot_date IS NOT NULL))
SELECT d.snapshot_date, d.previous_date,
  (SELECT count(*) FROM ids c WHERE c.snapshot_date = d.snapshot_date) AS active_ids,
  (SELECT count(*) FROM ids c WHERE c.snapshot_date = d.snapshot_date
     AND c.id NOT IN (SELECT id FROM ids p WHERE p.snapshot_date = d.previous_date)) AS new_ids,
  (SELECT count(*) FROM ids p WHERE p.snapshot_date = d.previous_date
     AND p.id NOT IN (SELECT id FROM ids c WHERE c.snapshot_date = d.snapshot_date)) AS gone_ids,
  (SELECT count(*) FROM ids c WHERE c.snapshot_date = d.snapshot_date
     AND c.id IN (SELECT id FROM ids p WHERE p.snapshot_date = d.previous_date)) AS kept_ids
FROM days d WHERE d.previous_date IS NOT NULL"""

CACHE_COVERAGE = """WITH cached AS (SELECT DISTINCT lon, lat FROM zone_cache),
rows AS (
  SELECT c.snapshot_date, c.lon, c.lat, (k.lon IS NOT NULL) AS is_cached
  FROM incidents_coordinates c LEFT JOIN cached k ON c.lon = k.lon AND c.lat = k.lat
)
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE lon IS NOT NULL AND lat IS NOT NULL) AS BIGINT) AS rows_with_cell,
  CAST(count(*) FILTER (WHERE is_cached) AS BIGINT) AS rows_cached,
  CAST(count(DISTINCT (lon, lat)) FILTER (WHERE lon IS NOT NULL AND lat IS NOT NULL) AS BIGINT) AS cells,
  CAST(count(DISTINCT (lon, lat)) FILTER (WHERE is_cached) AS BIGINT) AS cells_cached
FROM rows GROUP BY snapshot_date"""

CELLS_TO_GEOCODE = """SELECT lon, lat, min(server) AS server,
       CASE WHEN min(server) = 'US' THEN 'US' ELSE 'EU' END AS endpoint,
       CAST(count(*) AS BIGINT) AS rows
FROM incidents_coordinates c
WHERE lon IS NOT NULL AND lat IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM zone_cache z WHERE z.lon = c.lon AND z.lat = c.lat)
GROUP BY lon, lat"""

UNKNOWN_CELLS_AXIS = """SELECT DISTINCT server, lon, lat FROM incidents_coordinates
WHERE lon IS NOT NULL AND lat IS NOT NULL
  AND lon NOT IN (SELECT lon FROM zone_cache) AND lat NOT IN (SELECT lat FROM zone_cache)"""

ZONE_CACHE_CONFLICTS = """SELECT lon, lat, CAST(count(*) AS BIGINT) AS copies,
  CAST(count(DISTINCT (country_code, country, county, state_district, state, municipality,
                       city, town, village, postcode)) AS BIGINT) AS variants
FROM zone_cache GROUP BY lon, lat HAVING count(*) > 1"""

REVERSE_GEOCODE_CELLS = """WITH r AS (
  SELECT *, status = 200 AND body IS NOT NULL AND json_valid(body) AS ok FROM geocoder_replies
), chosen AS (
  SELECT lon, lat, server, body FROM (
    SELECT *, row_number() OVER (PARTITION BY lon, lat ORDER BY replied_at DESC, server) AS rn
    FROM r WHERE ok) WHERE rn = 1
), cells AS (
  SELECT lon, lat, bool_or(ok) AS any_ok, bool_or(status = 429) AS any_429, min(server) AS min_server
  FROM r GROUP BY lon, lat
)
SELECT c.lon, c.lat,
  CASE WHEN c.any_ok THEN 'located' WHEN c.any_429 THEN 'rate_limited' ELSE 'failed' END AS outcome,
  CASE WHEN coalesce(h.server, c.min_server) = 'US' THEN 'US' ELSE 'EU' END AS endpoint,
  TRY_CAST(json_extract_string(h.body, '$.lon') AS DOUBLE) AS reply_lon,
  TRY_CAST(json_extract_string(h.body, '$.lat') AS DOUBLE) AS reply_lat,
  json_extract_string(h.body, '$.address.country_code') AS country_code,
  json_extract_string(h.body, '$.address.country') AS country,
  json_extract_string(h.body, '$.address.state') AS state,
  json_extract_string(h.body, '$.address.county') AS county,
  json_extract_string(h.body, '$.address.city') AS city,
  json_extract_string(h.body, '$.address.town') AS town,
  json_extract_string(h.body, '$.address.village') AS village,
  json_extract_string(h.body, '$.address.postcode') AS postcode
FROM cells c LEFT JOIN chosen h ON c.lon = h.lon AND c.lat = h.lat"""

SCAN_COUNTRY_BOXES = """SELECT code AS country, json_extract_string(entry, '$[0]') AS name,
  CAST(json_extract(entry, '$[1][0]') AS DOUBLE) AS min_lon,
  CAST(json_extract(entry, '$[1][1]') AS DOUBLE) AS min_lat,
  CAST(json_extract(entry, '$[1][2]') AS DOUBLE) AS max_lon,
  CAST(json_extract(entry, '$[1][3]') AS DOUBLE) AS max_lat
FROM box_entries"""

_BOXES = f"""boxes AS ({SCAN_COUNTRY_BOXES}
  WHERE code IN (SELECT code FROM supported_codes)),
sized AS (
  SELECT *, greatest(1, CAST(ceil((max_lon - min_lon) * 111 / 100) AS BIGINT)) AS nx,
            greatest(1, CAST(ceil((max_lat - min_lat) * 85 / 100) AS BIGINT)) AS ny
  FROM boxes)"""

TILE_GRID_SIZES = f"""WITH {_BOXES}
SELECT country, nx, ny, nx * ny AS tiles, (max_lon - min_lon) / nx AS lon_step,
       (max_lat - min_lat) / ny AS lat_step
FROM sized"""

PREPARE_TILES = f"""WITH {_BOXES},
steps AS (SELECT *, (max_lon - min_lon) / nx AS lon_step, (max_lat - min_lat) / ny AS lat_step FROM sized),
grid AS (
  SELECT country, name, i, j, min_lon + i * lon_step AS lo_lon, min_lat + j * lat_step AS lo_lat,
         lon_step, lat_step
  FROM steps, range(0, nx) r1(i), range(0, ny) r2(j)
)
SELECT country || '-' || CAST(i AS VARCHAR) || '-' || CAST(j AS VARCHAR) AS tile_id, country, name,
       CAST(i AS BIGINT) AS i, CAST(j AS BIGINT) AS j, lo_lon AS min_lon, lo_lat AS min_lat,
       lo_lon + lon_step AS max_lon, lo_lat + lat_step AS max_lat
FROM grid"""

UNBOXED_SUPPORTED_CODES = """SELECT code, CAST(count(*) AS BIGINT) AS listed FROM supported_codes
WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM box_entries)
GROUP BY code"""

_TILE_BOUNDS = """tiles AS (
  SELECT tile_id, country, server, bbox,
         string_split_regex(trim(bbox), '\\s*,\\s*') AS parts FROM tile_list
), typed AS (
  SELECT tile_id, country, server, bbox,
    CASE WHEN len(parts) = 4 AND list_bool_and([TRY_CAST(p AS DOUBLE) IS NOT NULL FOR p IN parts])
         THEN [TRY_CAST(p AS DOUBLE) FOR p IN parts] END AS b
  FROM tiles
)"""

SCAN_TILE_LIST = f"""WITH {_TILE_BOUNDS}
SELECT tile_id, country, b[1] AS min_lon, b[2] AS min_lat, b[3] AS max_lon, b[4] AS max_lat, server,
       CASE WHEN server = 'US' THEN 'US' ELSE 'EU' END AS server_used,
       CASE WHEN b IS NOT NULL THEN
         CAST(b[1] AS VARCHAR) || ',' || CAST(b[2] AS VARCHAR) || ',' ||
         CAST(b[3] AS VARCHAR) || ',' || CAST(b[4] AS VARCHAR) END AS request_bbox
FROM typed"""

OVERLAPPING_TILES = f"""WITH {_TILE_BOUNDS},
r AS (SELECT tile_id, country, b[1] AS x0, b[2] AS y0, b[3] AS x1, b[4] AS y1 FROM typed WHERE b IS NOT NULL)
SELECT a.tile_id AS tile_a, c.tile_id AS tile_b,
  (least(a.x1, c.x1) - greatest(a.x0, c.x0)) * (least(a.y1, c.y1) - greatest(a.y0, c.y0))
  / least((a.x1 - a.x0) * (a.y1 - a.y0), (c.x1 - c.x0) * (c.y1 - c.y0)) AS overlap_fraction
FROM r a JOIN r c ON a.tile_id < c.tile_id
WHERE (a.country IS NULL OR c.country IS NULL OR a.country <> c.country)
  AND least(a.x1, c.x1) - greatest(a.x0, c.x0) > 1e-9
  AND least(a.y1, c.y1) - greatest(a.y0, c.y0) > 1e-9"""

_DISTINCT_LANDINGS = """landed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY response_id) AS rn FROM tile_responses)
  WHERE rn = 1
), classified AS (
  SELECT *,
    CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) THEN 'ok'
         WHEN status = 200 THEN 'malformed'
         WHEN status = 429 THEN 'rate_limited' ELSE 'failed' END AS outcome,
    CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body)
         THEN json_array_length(json_extract(body, '$.incidents')) END AS n_incidents
  FROM landed
)"""

RESPONSE_OUTCOMES = f"""WITH {_DISTINCT_LANDINGS}
SELECT snapshot_date, tile_id, CAST(count(*) AS BIGINT) AS requests,
  CAST(count(*) FILTER (WHERE outcome = 'ok') AS BIGINT) AS ok,
  CAST(count(*) FILTER (WHERE outcome = 'malformed') AS BIGINT) AS malformed,
  CAST(count(*) FILTER (WHERE outcome = 'rate_limited') AS BIGINT) AS rate_limited,
  CAST(count(*) FILTER (WHERE outcome = 'failed') AS BIGINT) AS failed,
  CAST(coalesce(sum(n_incidents), 0) AS BIGINT) AS incidents,
  max(attempts) AS max_attempts
FROM classified GROUP BY snapshot_date, tile_id"""

PRODUCTIVE_TILES = f"""WITH {_DISTINCT_LANDINGS},
hits AS (
  SELECT tile_id, CAST(count(*) AS BIGINT) AS responses, CAST(sum(n_incidents) AS BIGINT) AS incidents
  FROM classified WHERE outcome = 'ok' AND n_incidents > 0 GROUP BY tile_id
)
SELECT t.tile_id, t.country, t.bbox, t.server, h.responses, h.incidents
FROM tile_list t JOIN hits h ON t.tile_id = h.tile_id"""

MALFORMED_RESPONSES = f"""WITH {_DISTINCT_LANDINGS}
SELECT response_id, tile_id, snapshot_date, landed_at, CAST(length(body) AS BIGINT) AS body_chars
FROM classified
WHERE status = 200 AND (body IS NULL OR NOT json_valid(body)
   OR json_type(json_extract(body, '$.incidents')) IS DISTINCT FROM 'ARRAY')"""

REPLAYED_LANDINGS = """WITH g AS (
  SELECT response_id, count(*) AS copies,
         count(DISTINCT (response_id, tile_id, server, snapshot_date, fetched_at, landed_at,
                         status, attempts, body)) AS variants,
         arg_min(snapshot_date, landed_at) AS snapshot_date, arg_min(tile_id, landed_at) AS tile_id
  FROM tile_responses GROUP BY response_id HAVING count(*) > 1
)
SELECT response_id, CAST(copies AS BIGINT) AS copies, variants = 1 AS identical, snapshot_date, tile_id
FROM g"""

_LANDED_INCIDENTS = f"""{_DISTINCT_LANDINGS}, ok AS (
  SELECT * FROM classified
  WHERE outcome = 'ok' AND json_type(json_extract(body, '$.incidents')) = 'ARRAY'
), elements AS (
  SELECT response_id, snapshot_date, server,
         unnest(json_extract(body, '$.incidents[*]')) AS e,
         generate_subscripts(json_extract(body, '$.incidents[*]'), 1) - 1 AS pos
  FROM ok
), shaped AS (
  SELECT *, json_extract(e, '$.geometry.coordinates') AS c FROM elements
), vertices AS (
  SELECT *,
    CASE WHEN c IS NULL THEN NULL
         WHEN json_array_length(c) = 0 THEN []::DOUBLE[][]
         WHEN json_type(json_extract(c, '$[0]')) = 'ARRAY' THEN TRY_CAST(c AS DOUBLE[][])
         ELSE [TRY_CAST(c AS DOUBLE[])] END AS v
  FROM shaped
), cells AS (
  SELECT *, round(list_avg([p[1] FOR p IN v]), 2) AS lon, round(list_avg([p[2] FOR p IN v]), 2) AS lat
  FROM vertices
)"""

INGEST_TILE_RESPONSES = f"""WITH {_LANDED_INCIDENTS}
SELECT response_id, CAST(pos AS BIGINT) AS pos, snapshot_date, server,
       json_extract_string(e, '$.properties.id') AS id,
       CAST(json_extract(e, '$.properties.iconCategory') AS BIGINT) AS icon_category,
       json_extract_string(e, '$.properties.startTime') AS start_time_text,
       lon, lat
FROM cells"""

UNLOCATABLE_INCIDENTS = f"""WITH {_LANDED_INCIDENTS}
SELECT response_id, CAST(pos AS BIGINT) AS pos, snapshot_date,
       json_extract_string(e, '$.properties.id') AS id,
       CAST(coalesce(len(v), 0) AS BIGINT) AS vertices
FROM cells WHERE lon IS NULL OR lat IS NULL"""

STREAM_SNAPSHOT_COUNTS = f"""WITH {_DISTINCT_LANDINGS}
SELECT snapshot_date, CASE WHEN server = 'US' THEN 'US' ELSE 'EU' END AS server_used,
       CAST(count(*) AS BIGINT) AS responses, CAST(sum(coalesce(n_incidents, 0)) AS BIGINT) AS incidents
FROM classified WHERE outcome = 'ok'
GROUP BY ALL"""

LATE_LANDINGS = f"""WITH {_DISTINCT_LANDINGS}
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS landed,
       CAST(count(*) FILTER (WHERE landed_at - fetched_at > INTERVAL 24 HOUR) AS BIGINT) AS late,
       max(landed_at) AS last_landed_at,
       count(*) FILTER (WHERE landed_at - fetched_at > INTERVAL 24 HOUR) > 0 AS needs_rebuild
FROM landed GROUP BY snapshot_date"""

_ADDRESS_KEYS = [
    "country_code", "country", "county", "state_district", "state", "municipality", "city",
    "town", "village", "postcode", "suburb", "city_district",
]

REFRESH_ZONE_CACHE = """WITH cells AS (
  SELECT DISTINCT lon, lat FROM incidents_coordinates WHERE lon IS NOT NULL AND lat IS NOT NULL
), new_cells AS (
  SELECT * FROM cells c WHERE NOT EXISTS (SELECT 1 FROM zone_cache z WHERE z.lon = c.lon AND z.lat = c.lat)
), answers AS (
  SELECT lon, lat, body FROM (
    SELECT *, row_number() OVER (PARTITION BY lon, lat ORDER BY replied_at DESC, server) AS rn
    FROM geocoder_replies WHERE status = 200 AND body IS NOT NULL AND json_valid(body)) WHERE rn = 1
)
SELECT * FROM zone_cache
UNION ALL
SELECT n.lon, n.lat, """ + ",\n       ".join(
    f"json_extract_string(a.body, '$.address.{k}') AS {k}" for k in _ADDRESS_KEYS
) + """
FROM new_cells n JOIN answers a ON n.lon = a.lon AND n.lat = a.lat"""

LOAD_LATEST_SNAPSHOT = """SELECT * FROM incidents_data
WHERE snapshot_date = (SELECT max(snapshot_date) FROM incidents_data)"""

# The fixed part of the per-incident gaps: every column but city, whose
# placement among rows with equal start times is open.
INCIDENT_GAPS_WITHOUT_CITY = f"""WITH {_GAPS}
SELECT snapshot_date, country, start_time, following_incident, gap AS time_between_incidents
FROM gap_seconds"""

# The keys of the de-duplicated fact table: ids present on both sides.
INCIDENT_FACTS_DEDUPED_KEYS = f"""WITH {_facts_ctes()}
SELECT DISTINCT s.snapshot_date, s.id
FROM staged s JOIN located l ON s.snapshot_date = l.snapshot_date AND s.id = l.id"""

# Overlap links between listed tiles, whatever their countries.
TILE_OVERLAP_LINKS = f"""WITH {_TILE_BOUNDS},
r AS (SELECT tile_id, b[1] AS x0, b[2] AS y0, b[3] AS x1, b[4] AS y1 FROM typed WHERE b IS NOT NULL)
SELECT a.tile_id AS src, c.tile_id AS dst
FROM r a JOIN r c ON a.tile_id < c.tile_id
WHERE least(a.x1, c.x1) - greatest(a.x0, c.x0) > 1e-9
  AND least(a.y1, c.y1) - greatest(a.y0, c.y0) > 1e-9"""

LISTED_TILES = f"""WITH {_TILE_BOUNDS}
SELECT tile_id FROM typed WHERE b IS NOT NULL"""

# Busy cells in integer hundredths with their row counts.
BUSY_CELLS = """SELECT CAST(round(lon * 100) AS BIGINT) AS ilon, CAST(round(lat * 100) AS BIGINT) AS ilat,
       count(*) AS rows
FROM incidents_coordinates WHERE lon IS NOT NULL AND lat IS NOT NULL
GROUP BY ALL HAVING count(*) >= 5"""

# Exact distinct ids per country and snapshot over located rows.
DISTINCT_INCIDENTS = f"""WITH {_LOCATED}
SELECT snapshot_date, country, count(DISTINCT id) AS exact_ids, count(*) AS rows
FROM located WHERE id IS NOT NULL AND country IS NOT NULL GROUP BY ALL"""

# Sorted delays per country and snapshot over located facts.
DELAYS_BY_GROUP = f"""WITH {_facts_ctes()}
SELECT snapshot_date, country, list_sort(list(delay)) AS delays
FROM facts WHERE country IS NOT NULL AND delay IS NOT NULL GROUP BY ALL"""

# Exact rows naming each road per snapshot, and rows per snapshot.
ROAD_COUNTS = """WITH per_row AS (
  SELECT snapshot_date, list_distinct(roadNumbers) AS roads FROM incidents_data
), named AS (
  SELECT snapshot_date, unnest(roads) AS road FROM per_row
)
SELECT n.snapshot_date, n.road, count(*) AS rows, max(d.day_rows) AS day_rows
FROM named n JOIN (SELECT snapshot_date, count(*) AS day_rows FROM incidents_data GROUP BY ALL) d
  ON n.snapshot_date = d.snapshot_date
WHERE n.road IS NOT NULL GROUP BY ALL"""

TILE_YIELD = f"""WITH {_DISTINCT_LANDINGS}, {_TILE_BOUNDS},
per_day AS (
  SELECT tile_id, snapshot_date, sum(coalesce(n_incidents, 0)) AS n
  FROM classified WHERE outcome = 'ok' GROUP BY ALL
), per_tile AS (
  SELECT tile_id, count(*) AS days, sum(n) AS n FROM per_day GROUP BY tile_id
)
SELECT t.tile_id, t.country, (b[3] - b[1]) * (b[4] - b[2]) AS area_sq_degrees,
       CAST(coalesce(p.days, 0) AS BIGINT) AS answered_days, CAST(coalesce(p.n, 0) AS BIGINT) AS incidents,
       CASE WHEN p.days > 0 THEN p.n / p.days END AS incidents_per_day,
       CASE WHEN p.days > 0 AND (b[3] - b[1]) * (b[4] - b[2]) > 0
            THEN p.n / p.days / ((b[3] - b[1]) * (b[4] - b[2])) END AS incidents_per_day_per_sq_degree
FROM typed t LEFT JOIN per_tile p ON t.tile_id = p.tile_id"""

GEOCODER_BUDGET = """WITH cells AS (
  SELECT lon, lat, min(snapshot_date) AS snapshot_date, count(*) AS rows
  FROM incidents_coordinates WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY lon, lat
), new_cells AS (
  SELECT * FROM cells c WHERE NOT EXISTS (SELECT 1 FROM zone_cache z WHERE z.lon = c.lon AND z.lat = c.lat)
)
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS new_cells, CAST(sum(rows) AS BIGINT) AS rows,
       ceil(count(*) / 2) * 0.7 AS min_seconds
FROM new_cells GROUP BY snapshot_date"""

STREAM_DAILY_REFRESH = f"""WITH {_LANDED_INCIDENTS},
inc AS (
  SELECT snapshot_date, server, json_extract_string(e, '$.properties.id') AS id,
         CAST(json_extract(e, '$.properties.iconCategory') AS BIGINT) AS iconCategory,
         json_extract_string(e, '$.properties.startTime') AS startTime, lon, lat
  FROM cells
), new_cells AS (
  SELECT DISTINCT lon, lat FROM inc i
  WHERE lon IS NOT NULL AND lat IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM zone_cache z WHERE z.lon = i.lon AND z.lat = i.lat)
), answers AS (
  SELECT lon, lat, body FROM (
    SELECT *, row_number() OVER (PARTITION BY lon, lat ORDER BY replied_at DESC, server) AS rn
    FROM geocoder_replies WHERE status = 200 AND body IS NOT NULL AND json_valid(body)) WHERE rn = 1
), zones AS (
  SELECT lon, lat, country, city FROM zone_cache
  UNION ALL
  SELECT n.lon, n.lat, json_extract_string(a.body, '$.address.country'),
         json_extract_string(a.body, '$.address.city')
  FROM new_cells n JOIN answers a ON n.lon = a.lon AND n.lat = a.lat
), staged AS (
  SELECT snapshot_date, id, {_feed_time('startTime')} AS start_time, {_CAUSE_CASE} AS incident_cause
  FROM inc
), located AS (
  SELECT i.snapshot_date, i.id, z.city, z.country
  FROM inc i LEFT JOIN zones z ON i.lon = z.lon AND i.lat = z.lat
), facts AS (
  SELECT s.snapshot_date, CAST(s.start_time AS DATE) AS occurence_date, s.incident_cause, l.country
  FROM staged s JOIN located l ON s.snapshot_date = l.snapshot_date AND s.id = l.id
)
{_daily('country')}"""

OVERLAP_TILE_GROUPS = f"""WITH RECURSIVE {_TILE_BOUNDS},
r AS (SELECT tile_id, b[1] AS x0, b[2] AS y0, b[3] AS x1, b[4] AS y1 FROM typed WHERE b IS NOT NULL),
links AS (
  SELECT a.tile_id AS src, c.tile_id AS dst FROM r a JOIN r c ON a.tile_id <> c.tile_id
  WHERE least(a.x1, c.x1) - greatest(a.x0, c.x0) > 1e-9 AND least(a.y1, c.y1) - greatest(a.y0, c.y0) > 1e-9
),
reach(tile_id, other) AS (
  SELECT tile_id, tile_id FROM r
  UNION
  SELECT reach.tile_id, links.dst FROM reach JOIN links ON reach.other = links.src
),
groups AS (SELECT tile_id, min(other) AS group_id FROM reach GROUP BY tile_id)
SELECT tile_id, group_id, CAST(count(*) OVER (PARTITION BY group_id) AS BIGINT) AS group_size FROM groups"""

HOTSPOT_CELL_CLUSTERS = f"""WITH RECURSIVE busy AS ({BUSY_CELLS}),
links AS (
  SELECT a.ilon AS alon, a.ilat AS alat, b.ilon AS blon, b.ilat AS blat
  FROM busy a JOIN busy b ON abs(a.ilon - b.ilon) <= 1 AND abs(a.ilat - b.ilat) <= 1
),
reach(ilon, ilat, olon, olat) AS (
  SELECT ilon, ilat, ilon, ilat FROM busy
  UNION
  SELECT reach.ilon, reach.ilat, links.blon, links.blat FROM reach
  JOIN links ON reach.olon = links.alon AND reach.olat = links.alat
),
spots AS (SELECT ilon, ilat, min((olon, olat)) AS h FROM reach GROUP BY ilon, ilat),
sized AS (
  SELECT s.ilon, s.ilat, s.h, count(*) OVER (PARTITION BY s.h) AS cells,
         sum(b.rows) OVER (PARTITION BY s.h) AS rows
  FROM spots s JOIN busy b ON s.ilon = b.ilon AND s.ilat = b.ilat
)
SELECT ilon / 100.0 AS lon, ilat / 100.0 AS lat, h[1] / 100.0 AS hotspot_lon, h[2] / 100.0 AS hotspot_lat,
       CAST(cells AS BIGINT) AS hotspot_cells, CAST(rows AS BIGINT) AS hotspot_rows
FROM sized"""

# Sorted valid durations (minutes) per snapshot, cause and delay class.
DURATIONS_BY_GROUP = f"""WITH staged AS (SELECT {_staged_cols(_CAUSE_CASE)} FROM incidents_data),
d AS (
  SELECT snapshot_date, incident_cause, magnitude_of_delay,
         date_diff('second', start_time, end_time) / 60.0 AS minutes
  FROM staged
)
SELECT snapshot_date, incident_cause, magnitude_of_delay, list_sort(list(minutes)) AS minutes
FROM d WHERE minutes >= 0 GROUP BY ALL"""

# Jobs whose result the SQL above states exactly, by job name.
ACTIVE_INCIDENTS = f"""WITH {_LOCATED},
times AS (SELECT id, snapshot_date, {_feed_time('startTime')} AS s, {_feed_time('endTime')} AS e
  FROM incidents_data WHERE id IS NOT NULL),
periods AS (SELECT id, min(s) AS s, coalesce(max(e), CAST(max(snapshot_date) + 1 AS TIMESTAMP)) AS e FROM times GROUP BY id),
open AS (SELECT DISTINCT country, p.* FROM periods p JOIN located USING (id) WHERE e > s AND country IS NOT NULL),
days AS (SELECT o.*, CAST(d AS DATE) AS day, greatest(s, d) AS since
  FROM open o, unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS u(d)),
counted AS (SELECT a.country, a.day, a.since, count(*) AS running
  FROM (SELECT DISTINCT country, day, since FROM days) a
  JOIN days b ON a.country = b.country AND a.day = b.day AND b.since <= a.since AND a.since < b.e GROUP BY ALL),
peaks AS (SELECT country, day, running, since FROM counted
  QUALIFY row_number() OVER (PARTITION BY country, day ORDER BY running DESC, since) = 1)
SELECT country, day, count(*) AS active, any_value(running) AS peak_active, any_value(peaks.since) AS peak_at
FROM days JOIN peaks USING (country, day) GROUP BY country, day"""

# Between two neighbouring starts or ends, a road is closed throughout or not at all.
ROAD_CLOSURE_TIME = f"""WITH {_LOCATED},
closures AS (SELECT DISTINCT l.country, road, d.id, d.s, d.e FROM (
    SELECT snapshot_date, id, {_feed_time('startTime')} AS s, {_feed_time('endTime')} AS e, unnest(roadNumbers) AS road
    FROM incidents_data WHERE iconCategory = 8) d
  JOIN located l ON l.id = d.id AND l.snapshot_date = d.snapshot_date
  WHERE e > s AND road IS NOT NULL AND l.country IS NOT NULL),
parts AS (SELECT country, road, id, CAST(m AS DATE) AS month, greatest(s, m) AS s, least(e, m + INTERVAL 1 MONTH) AS e
  FROM closures, unnest(generate_series(date_trunc('month', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 MONTH)) AS u(m)),
edges AS (SELECT country, road, month, s AS t FROM parts UNION SELECT country, road, month, e FROM parts),
steps AS (SELECT *, lead(t) OVER (PARTITION BY country, road, month ORDER BY t) AS until FROM edges),
closed AS (SELECT country, road, month, sum(date_diff('second', t, until)) AS seconds FROM steps x
  WHERE EXISTS (SELECT 1 FROM parts p WHERE p.country = x.country AND p.road = x.road AND p.month = x.month
    AND p.s <= x.t AND p.e >= x.until) GROUP BY ALL)
SELECT country, road, month, CAST(any_value(seconds) AS BIGINT) AS closed_seconds, count(DISTINCT id) AS incidents
FROM parts JOIN closed USING (country, road, month) GROUP BY country, road, month"""

RERUN_SNAPSHOT_DAYS = f"""WITH {_LANDED_INCIDENTS}, standing AS (
  SELECT response_id, tile_id FROM ok
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, tile_id ORDER BY fetched_at DESC NULLS LAST, response_id DESC) = 1
)
SELECT response_id, CAST(pos AS BIGINT) AS pos, snapshot_date, tile_id, json_extract_string(e, '$.properties.id') AS id, lon, lat
FROM cells JOIN standing USING (response_id)"""

def _km(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    return (
        f"2 * 6371 * asin(sqrt(least(1, pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))))"
    )


JAMS_AFTER_ACCIDENTS = f"""WITH {_LANDED_INCIDENTS}, inc AS (
  SELECT json_extract_string(e, '$.properties.id') AS id, CAST(json_extract(e, '$.properties.iconCategory') AS BIGINT) AS icon,
         json_extract_string(e, '$.properties.startTime') AS startTime, lon, lat FROM cells
), seen AS (SELECT DISTINCT id, icon, {_feed_time('startTime')} AS t, lon, lat FROM inc
  WHERE id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL)
SELECT a.id AS accident_id, j.id AS jam_id, min(date_diff('second', a.t, j.t)) AS seconds_after, min({_km('a.lon', 'a.lat', 'j.lon', 'j.lat')}) AS distance_km
FROM seen a JOIN seen j ON a.icon = 1 AND j.icon = 6 AND a.id <> j.id AND date_diff('second', a.t, j.t) BETWEEN 0 AND 7200
WHERE {_km('a.lon', 'a.lat', 'j.lon', 'j.lat')} <= 10 GROUP BY a.id, j.id"""

COUNTRY_BY_NEAREST_CELL = f"""WITH cached AS (SELECT lon, lat, min(country) AS country FROM zone_cache GROUP BY lon, lat),
unknown AS (SELECT lon, lat, count(*) AS n FROM incidents_coordinates c WHERE lon IS NOT NULL AND lat IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cached z WHERE z.lon = c.lon AND z.lat = c.lat) GROUP BY lon, lat),
near AS (SELECT u.*, z.lon AS near_lon, z.lat AS near_lat, z.country, {_km('u.lon', 'u.lat', 'z.lon', 'z.lat')} AS km FROM unknown u, cached z),
ties AS (SELECT *, min(km) OVER (PARTITION BY lon, lat) AS distance_km FROM near)
SELECT lon, lat, near_lon, near_lat, distance_km, country, n AS rows FROM ties WHERE km <= distance_km + 0.001
QUALIFY row_number() OVER (PARTITION BY lon, lat ORDER BY near_lon, near_lat) = 1"""

BUILD_TILE_LIST = f"""WITH grid_tiles AS ({PREPARE_TILES}),
seen AS (SELECT lon, lat, min(server) AS server FROM incidents_coordinates WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY lon, lat),
held AS (SELECT s.*, t.tile_id, count(*) OVER (PARTITION BY t.tile_id) AS n FROM seen s JOIN grid_tiles t
  ON s.lon BETWEEN t.min_lon AND t.max_lon AND s.lat BETWEEN t.min_lat AND t.max_lat),
owned AS (SELECT * FROM held QUALIFY row_number() OVER (PARTITION BY lon, lat ORDER BY n DESC, tile_id) = 1)
SELECT t.tile_id, t.country, [t.min_lon, t.min_lat, t.max_lon, t.max_lat] AS bbox,
       CASE WHEN min(o.server) = 'US' THEN 'US' ELSE 'EU' END AS server, count(*) AS cells
FROM owned o JOIN grid_tiles t USING (tile_id) GROUP BY ALL"""

FILL_MISSED_SNAPSHOTS = f"""WITH {_LANDED_INCIDENTS}, answers AS (SELECT DISTINCT tile_id, snapshot_date FROM ok),
inc AS (SELECT DISTINCT json_extract_string(e, '$.properties.id') AS id, tile_id, c.snapshot_date FROM cells c JOIN ok USING (response_id)),
days AS (SELECT id, CAST(d AS DATE) AS day FROM (SELECT id, min(snapshot_date) AS a, max(snapshot_date) AS b FROM inc WHERE id IS NOT NULL GROUP BY id),
  unnest(generate_series(a, b, INTERVAL 1 DAY)) AS u(d))
SELECT day AS snapshot_date, id, (SELECT max(snapshot_date) FROM inc i WHERE i.id = d.id AND i.snapshot_date < day) AS seen_before,
       (SELECT min(snapshot_date) FROM inc i WHERE i.id = d.id AND i.snapshot_date > day) AS seen_after
FROM days d WHERE NOT EXISTS (SELECT 1 FROM inc i WHERE i.id = d.id AND i.snapshot_date = day)
  AND NOT EXISTS (SELECT 1 FROM inc i JOIN answers a USING (tile_id) WHERE i.id = d.id AND a.snapshot_date = day)"""

INCIDENT_REGISTER = f"""WITH {_LANDED_INCIDENTS}, seen AS (
  SELECT id, snapshot_date, iconCategory, startTime, endTime FROM incidents_data
  UNION ALL SELECT json_extract_string(e, '$.properties.id'), snapshot_date, CAST(json_extract(e, '$.properties.iconCategory') AS BIGINT),
         json_extract_string(e, '$.properties.startTime'), json_extract_string(e, '$.properties.endTime') FROM cells
), places AS (
  SELECT c.id, c.snapshot_date, lon, lat FROM incidents_coordinates c SEMI JOIN incidents_data d ON d.id = c.id AND d.snapshot_date = c.snapshot_date
  UNION ALL SELECT json_extract_string(e, '$.properties.id'), snapshot_date, lon, lat FROM cells
), place AS (SELECT * FROM places WHERE lon IS NOT NULL AND lat IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, lon, lat) = 1),
span AS (SELECT id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(DISTINCT snapshot_date) AS days_seen,
  min({_feed_time('startTime')}) AS start_time FROM seen WHERE id IS NOT NULL GROUP BY id),
latest AS (SELECT s.id, max({_feed_time('endTime')}) AS end_time, min(iconCategory) AS iconCategory
  FROM seen s JOIN span p ON p.id = s.id AND p.last_seen = s.snapshot_date GROUP BY s.id)
SELECT id, first_seen, last_seen, days_seen, start_time, end_time, {_CAUSE_CASE} AS incident_cause, p.lon, p.lat,
  (SELECT min(country) FROM zone_cache z WHERE z.lon = p.lon AND z.lat = p.lat) AS country,
  (SELECT min(city) FROM zone_cache z WHERE z.lon = p.lon AND z.lat = p.lat) AS city
FROM span JOIN latest USING (id) LEFT JOIN place p USING (id)"""

INCIDENT_HISTORY = f"""WITH dates AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n FROM (SELECT DISTINCT snapshot_date FROM incidents_data)),
states AS (SELECT id, n, snapshot_date, min(iconCategory) AS icon_category, max(magnitudeOfDelay) AS delay_category, max({_feed_time('endTime')}) AS end_time
  FROM incidents_data JOIN dates USING (snapshot_date) WHERE id IS NOT NULL GROUP BY ALL),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY id, icon_category, delay_category, end_time ORDER BY n) AS run FROM states)
SELECT id, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to, icon_category, delay_category, end_time
FROM runs GROUP BY id, run, icon_category, delay_category, end_time"""

STREAM_INCIDENT_CHANGES = f"""WITH {_LANDED_INCIDENTS}, inc AS (
  SELECT json_extract_string(e, '$.properties.id') AS id, fetched_at AS t, CAST(json_extract(e, '$.properties.iconCategory') AS BIGINT) AS icon_category,
         CAST(json_extract(e, '$.properties.magnitudeOfDelay') AS BIGINT) AS delay_category, json_extract_string(e, '$.properties.endTime') AS end_time_text,
         CAST(json_extract(e, '$.properties.numberOfReports') AS BIGINT) AS number_of_reports, response_id, pos
  FROM cells JOIN ok USING (response_id)
), seen AS (SELECT * FROM inc WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id, t ORDER BY response_id DESC, pos DESC) = 1),
steps AS (SELECT *, (icon_category, delay_category, end_time_text, number_of_reports) AS now, lag((icon_category, delay_category, end_time_text, number_of_reports)) OVER w AS was,
  t - lag(t) OVER w AS since, lead(t) OVER w - t AS until FROM seen WINDOW w AS (PARTITION BY id ORDER BY t))
SELECT id, t AS changed_at, CASE WHEN since IS NULL OR since > INTERVAL 72 HOUR THEN 'opened' ELSE 'changed' END AS change,
  icon_category, delay_category, end_time_text, number_of_reports FROM steps WHERE since IS NULL OR since > INTERVAL 72 HOUR OR now IS DISTINCT FROM was
UNION ALL SELECT id, t + INTERVAL 72 HOUR, 'closed', icon_category, delay_category, end_time_text, number_of_reports FROM steps
WHERE (until IS NULL OR until > INTERVAL 72 HOUR) AND t + INTERVAL 72 HOUR < (SELECT max(fetched_at) FROM tile_responses)"""

SPLIT_OVERSIZED_TILES = f"""WITH {_TILE_BOUNDS},
areas AS (SELECT *, 6371 * 6371 * radians(b[3] - b[1]) * (sin(radians(b[4])) - sin(radians(b[2]))) AS km2 FROM typed WHERE b IS NOT NULL),
sized AS (SELECT *, greatest(1, CAST(ceil(km2 / 10000) AS BIGINT)) AS parts FROM areas)
SELECT tile_id, part, parts, country, server, b[1] + part * (b[3] - b[1]) / parts AS min_lon, b[2] AS min_lat,
       b[1] + (part + 1) * (b[3] - b[1]) / parts AS max_lon, b[4] AS max_lat, km2 / parts AS area_km2
FROM sized, range(0, parts) AS r(part)"""

DASHBOARD_TOTALS = f"""WITH staged AS (SELECT {_staged_cols(_CAUSE_CASE)} FROM incidents_data), {_LOCATED},
pairs AS (SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, country, incident_cause, magnitude_of_delay, id, snapshot_date
  FROM staged JOIN located USING (id, snapshot_date))
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
    CASE WHEN grouping(incident_cause) = 0 THEN 'incident_cause' END, CASE WHEN grouping(magnitude_of_delay) = 0 THEN 'magnitude_of_delay' END) AS filtered_by,
  month, country, incident_cause, magnitude_of_delay, count(DISTINCT id) AS incidents, count(DISTINCT (id, snapshot_date)) AS incident_days
FROM pairs GROUP BY CUBE (month, country, incident_cause, magnitude_of_delay)"""

_NEWEST = """incidents_data AS (SELECT * FROM main.incidents_data WHERE snapshot_date = (SELECT max(snapshot_date) FROM main.incidents_data)),
incidents_coordinates AS (SELECT * FROM main.incidents_coordinates WHERE snapshot_date = (SELECT max(snapshot_date) FROM main.incidents_data))"""

PUBLISH_NAMED_TABLES = f"WITH {_NEWEST}\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({query})"
    for name, query in {
        "incidents_data": "FROM incidents_data", "incidents_coordinates": "FROM incidents_coordinates", "zones": "FROM zone_cache",
        "staged_incidents": STAGED_INCIDENTS, "incident_locations": INCIDENT_LOCATIONS, "incident_facts": INCIDENT_FACTS,
        "country_daily": COUNTRY_DAILY, "country_summary": COUNTRY_SUMMARY, "cause_breakdown": CAUSE_BREAKDOWN,
        "peak_hours": PEAK_HOURS, "daily_totals": DAILY_TOTALS, "time_between_incidents": TIME_BETWEEN_INCIDENTS,
    }.items()
)

BY_JOB = {
    "staged_incidents": STAGED_INCIDENTS,
    "incident_locations": INCIDENT_LOCATIONS,
    "incident_facts": INCIDENT_FACTS,
    "analysis_table": ANALYSIS_TABLE,
    "country_daily": COUNTRY_DAILY,
    "country_daily_causes": COUNTRY_DAILY_CAUSES,
    "country_daily_corrected_causes": COUNTRY_DAILY_CORRECTED_CAUSES,
    "city_daily": CITY_DAILY,
    "country_summary": COUNTRY_SUMMARY,
    "city_summary": CITY_SUMMARY,
    "cause_breakdown": CAUSE_BREAKDOWN,
    "peak_hours": PEAK_HOURS,
    "daily_totals": DAILY_TOTALS,
    "daily_totals_all_years": DAILY_TOTALS_ALL_YEARS,
    "time_between_incidents": TIME_BETWEEN_INCIDENTS,
    "mean_gap_by_month": MEAN_GAP_BY_MONTH,
    "check_not_null": CHECK_NOT_NULL,
    "check_unique": CHECK_UNIQUE,
    "check_accepted_values": CHECK_ACCEPTED_VALUES,
    "quality_report": QUALITY_REPORT,
    "invalid_time_quarantine": INVALID_TIME_QUARANTINE,
    "incident_events": INCIDENT_EVENTS,
    "incident_lifecycles": INCIDENT_LIFECYCLES,
    "snapshot_changes": SNAPSHOT_CHANGES,
    "cache_coverage": CACHE_COVERAGE,
    "cells_to_geocode": CELLS_TO_GEOCODE,
    "unknown_cells_axis": UNKNOWN_CELLS_AXIS,
    "zone_cache_conflicts": ZONE_CACHE_CONFLICTS,
    "reverse_geocode_cells": REVERSE_GEOCODE_CELLS,
    "scan_country_boxes": SCAN_COUNTRY_BOXES,
    "tile_grid_sizes": TILE_GRID_SIZES,
    "prepare_tiles": PREPARE_TILES,
    "unboxed_supported_codes": UNBOXED_SUPPORTED_CODES,
    "scan_tile_list": SCAN_TILE_LIST,
    "overlapping_tiles": OVERLAPPING_TILES,
    "response_outcomes": RESPONSE_OUTCOMES,
    "productive_tiles": PRODUCTIVE_TILES,
    "malformed_responses": MALFORMED_RESPONSES,
    "replayed_landings": REPLAYED_LANDINGS,
    "ingest_tile_responses": INGEST_TILE_RESPONSES,
    "unlocatable_incidents": UNLOCATABLE_INCIDENTS,
    "stream_snapshot_counts": STREAM_SNAPSHOT_COUNTS,
    "late_landings": LATE_LANDINGS,
    "refresh_zone_cache": REFRESH_ZONE_CACHE,
    "load_latest_snapshot": LOAD_LATEST_SNAPSHOT,
    "build_incident_models": INCIDENT_FACTS,
    "tile_yield": TILE_YIELD,
    "stream_daily_refresh": STREAM_DAILY_REFRESH,
    "overlap_tile_groups": OVERLAP_TILE_GROUPS,
    "hotspot_cell_clusters": HOTSPOT_CELL_CLUSTERS,
    "geocoder_budget": GEOCODER_BUDGET,
    "active_incidents": ACTIVE_INCIDENTS,
    "road_closure_time": ROAD_CLOSURE_TIME,
    "rerun_snapshot_days": RERUN_SNAPSHOT_DAYS,
    "jams_after_accidents": JAMS_AFTER_ACCIDENTS,
    "country_by_nearest_cell": COUNTRY_BY_NEAREST_CELL,
    "fill_missed_snapshots": FILL_MISSED_SNAPSHOTS,
    "incident_register": INCIDENT_REGISTER,
    "incident_history": INCIDENT_HISTORY,
    "publish_named_tables": PUBLISH_NAMED_TABLES,
    "stream_incident_changes": STREAM_INCIDENT_CHANGES,
    "split_oversized_tiles": SPLIT_OVERSIZED_TILES,
    "dashboard_totals": DASHBOARD_TOTALS,
}
