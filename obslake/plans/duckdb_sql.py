"""DuckDB SQL that states the result of some jobs independently.

Each constant is one complete query over the landed tables registered as
views under their names (`weather_payloads`, `weather_sites`,
`sdmx_payloads`). Tests run them with DuckDB and compare with the Spark
jobs. Jobs whose rows carry `location_id` (a Spark hash) have no entry.
"""

from __future__ import annotations

from obslake.config import DAILY_MEASURES, HOURLY_MEASURES, LOC

_DAILY_TYPES = {name: ("BIGINT" if dtype.simpleString() == "bigint" else "DOUBLE") for name, dtype in DAILY_MEASURES}
_LOC = ", ".join(LOC)

# Landed responses, one per request, with a strict JSON object body
# (DuckDB accepts NaN tokens, so they are excluded by pattern).
VALID_DOCUMENTS = r"""
landed AS (
  SELECT DISTINCT request_id, dataset, chunk, url, fetched_at, payload FROM weather_payloads WHERE status = 200
),
valid AS (
  SELECT request_id, dataset, chunk, url, fetched_at, payload::JSON AS j FROM landed
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
    AND NOT regexp_matches(payload, '[:,\[]\s*-?(NaN|Infinity)')
    AND rtrim(payload) LIKE '%}'
),
docs AS (
  SELECT request_id, dataset, chunk, url, fetched_at, j,
    TRY_CAST(j->>'$.latitude' AS DOUBLE) + 0.0 AS latitude,
    TRY_CAST(j->>'$.longitude' AS DOUBLE) + 0.0 AS longitude,
    j->>'$.timezone' AS timezone,
    j->>'$.timezone_abbreviation' AS timezone_abbreviation,
    TRY_CAST(j->>'$.utc_offset_seconds' AS BIGINT) AS utc_offset_seconds,
    TRY_CAST(j->>'$.elevation' AS DOUBLE) + 0.0 AS elevation
  FROM valid
)"""

_ARRAYS = ",\n    ".join(
    f"TRY_CAST(j->'$.daily.{name}' AS {_DAILY_TYPES[name]}[]) AS a_{name}" for name, _ in DAILY_MEASURES
)
_ELEMENTS = ",\n    ".join(f"a_{name}[i + 1] AS {name}" for name, _ in DAILY_MEASURES)

# Daily readings of archive documents before merging: valid, first
# position of each date in a document.
DAILY_CANDIDATES = (
    VALID_DOCUMENTS
    + f""",
daily_arrays AS (
  SELECT request_id, fetched_at, {_LOC},
    TRY_CAST(j->'$.daily.time' AS VARCHAR[]) AS t,
    {_ARRAYS}
  FROM docs WHERE dataset = 'weather_archive'
),
daily_positions AS (
  SELECT *, unnest(range(coalesce(len(t), 0))) AS i FROM daily_arrays
),
daily_parsed AS (
  SELECT *, CASE WHEN regexp_full_match(t[i + 1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 THEN try_strptime(t[i + 1], '%Y-%m-%d')::DATE END AS date
  FROM daily_positions
),
daily_first AS (
  SELECT *, row_number() OVER (PARTITION BY request_id, date ORDER BY i) AS nth
  FROM daily_parsed WHERE date IS NOT NULL
),
candidates AS (
  SELECT request_id, fetched_at, {_LOC}, date,
    {_ELEMENTS}
  FROM daily_first WHERE nth = 1
),
daily AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {_LOC}, date ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM candidates
  ) WHERE rn = 1
)"""
)

WEATHER_BRONZE_LANDING = """
SELECT DISTINCT request_id, dataset, chunk, url, payload, status, attempts, error, fetched_at
FROM weather_payloads WHERE status = 200
"""

SDMX_BRONZE_LANDING = """
SELECT DISTINCT request_id, dataset, chunk, url, body, content_encoding, status, attempts, error, fetched_at
FROM sdmx_payloads WHERE status = 200
"""

DUPLICATE_SITES = """
SELECT latitude, longitude, timezone, list_sort(list(site_id)) AS site_ids, count(*) AS n_sites
FROM weather_sites GROUP BY latitude, longitude, timezone HAVING count(*) >= 2
"""

FETCH_OUTCOME_CHECK = """
WITH fetches AS (
  SELECT DISTINCT 'weather' AS source, request_id, dataset, chunk, url, status, attempts, error, fetched_at FROM weather_payloads
  UNION ALL
  SELECT DISTINCT 'sdmx' AS source, request_id, dataset, chunk, url, status, attempts, error, fetched_at FROM sdmx_payloads
)
SELECT f.source, f.request_id, f.dataset, f.chunk, f.status, f.attempts, f.error, f.fetched_at,
  (f.status = 429 OR f.status >= 500) AS retryable,
  EXISTS (SELECT 1 FROM fetches s WHERE s.status = 200 AND s.dataset = f.dataset AND s.url = f.url
          AND s.fetched_at > f.fetched_at) AS resolved
FROM fetches f WHERE f.status <> 200
"""

WEATHER_DOCUMENT_PARSE = (
    "WITH "
    + VALID_DOCUMENTS.strip()
    + f"""
SELECT request_id, dataset, chunk, fetched_at, {_LOC},
  coalesce(json_array_length(j->'$.daily.time'), 0)::INTEGER AS n_daily,
  coalesce(json_array_length(j->'$.hourly.time'), 0)::INTEGER AS n_hourly,
  list_sort(list_filter(coalesce(json_keys(j, '$.daily'), []), lambda k: k <> 'time')) AS daily_measures,
  list_sort(list_filter(coalesce(json_keys(j, '$.hourly'), []), lambda k: k <> 'time')) AS hourly_measures
FROM docs
"""
)

LOCATION_CONFLICTS = (
    "WITH "
    + VALID_DOCUMENTS.strip()
    + f""",
locs AS (SELECT DISTINCT {_LOC} FROM docs)
SELECT latitude, longitude, timezone, count(*) AS n_locations,
  coalesce(list_sort(list(DISTINCT utc_offset_seconds) FILTER (WHERE utc_offset_seconds IS NOT NULL)), []) AS offsets,
  coalesce(list_sort(list(DISTINCT timezone_abbreviation) FILTER (WHERE timezone_abbreviation IS NOT NULL)), []) AS abbreviations,
  coalesce(list_sort(list(DISTINCT elevation) FILTER (WHERE elevation IS NOT NULL)), []) AS elevations,
  bool_or(elevation IS NULL) AS has_null_elevation
FROM locs GROUP BY latitude, longitude, timezone HAVING count(*) > 1
"""
)

DIURNAL_TEMPERATURE_RANGE = (
    "WITH "
    + DAILY_CANDIDATES.strip()
    + f"""
SELECT {_LOC}, year(date)::INTEGER AS year, month(date)::INTEGER AS month, count(*) AS n_days,
  avg(temperature_2m_max - temperature_2m_min) AS mean_range,
  max(temperature_2m_max - temperature_2m_min) AS max_range
FROM daily WHERE temperature_2m_max IS NOT NULL AND temperature_2m_min IS NOT NULL
GROUP BY ALL
"""
)

DRY_SPELL_LENGTHS = (
    "WITH "
    + DAILY_CANDIDATES.strip()
    + f""",
marked AS (
  SELECT {_LOC}, year(date)::INTEGER AS year, date, coalesce(precipitation_sum = 0, false) AS dry FROM daily
),
runs AS (
  SELECT *, CASE WHEN dry THEN date - (sum(dry::INTEGER) OVER (
      PARTITION BY {_LOC}, year ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER END AS run
  FROM marked
),
spells AS (
  SELECT {_LOC}, year, run, count(*) AS length, min(date) AS start FROM runs WHERE run IS NOT NULL GROUP BY ALL
),
years AS (SELECT {_LOC}, year, sum(dry::INTEGER) AS dry_days FROM marked GROUP BY ALL),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {_LOC}, year ORDER BY length DESC, start) AS rn FROM spells
  ) WHERE rn = 1
)
SELECT y.latitude, y.longitude, y.timezone, y.timezone_abbreviation, y.utc_offset_seconds, y.elevation, y.year,
  coalesce(b.length, 0)::INTEGER AS longest_spell, b.start AS spell_start, y.dry_days::BIGINT AS dry_days
FROM years y LEFT JOIN best b
  ON y.latitude IS NOT DISTINCT FROM b.latitude AND y.longitude IS NOT DISTINCT FROM b.longitude
  AND y.timezone IS NOT DISTINCT FROM b.timezone AND y.timezone_abbreviation IS NOT DISTINCT FROM b.timezone_abbreviation
  AND y.utc_offset_seconds IS NOT DISTINCT FROM b.utc_offset_seconds AND y.elevation IS NOT DISTINCT FROM b.elevation
  AND y.year = b.year
"""
)

_DIFFERS = " OR ".join(
    f"(min({name}) <> max({name}) OR (count({name}) > 0 AND count({name}) < count(*)))" for name, _ in DAILY_MEASURES
)

OVERLAPPING_FETCHES = (
    "WITH "
    + DAILY_CANDIDATES.strip()
    + f"""
SELECT {_LOC}, date, count(DISTINCT request_id) AS n_documents,
  arg_max(request_id, (fetched_at, request_id)) AS winner_request_id,
  coalesce({_DIFFERS}, false) AS values_differ
FROM candidates GROUP BY ALL HAVING count(DISTINCT request_id) >= 2
"""
)

_UNPIVOT = " UNION ALL ".join(
    f"SELECT {_LOC}, date, fetched_at, request_id, '{name}' AS measure, {name}::DOUBLE AS value FROM candidates"
    for name, _ in DAILY_MEASURES
)

WEATHER_REVISIONS = (
    "WITH "
    + DAILY_CANDIDATES.strip()
    + f""",
long AS ({_UNPIVOT}),
versions AS (
  SELECT {_LOC}, date, measure, value, min((fetched_at, request_id)) AS first_seen, max((fetched_at, request_id)) AS last_seen
  FROM long GROUP BY {_LOC}, date, measure, value
)
SELECT {_LOC}, date, measure, count(*) AS n_versions,
  arg_min_null(value, first_seen) AS earliest_value, arg_max_null(value, last_seen) AS latest_value
FROM versions GROUP BY ALL HAVING count(*) >= 2
"""
)

STATEMENTS = {
    "weather_bronze_landing": WEATHER_BRONZE_LANDING,
    "sdmx_bronze_landing": SDMX_BRONZE_LANDING,
    "duplicate_sites": DUPLICATE_SITES,
    "fetch_outcome_check": FETCH_OUTCOME_CHECK,
    "weather_document_parse": WEATHER_DOCUMENT_PARSE,
    "location_conflicts": LOCATION_CONFLICTS,
    "diurnal_temperature_range": DIURNAL_TEMPERATURE_RANGE,
    "dry_spell_lengths": DRY_SPELL_LENGTHS,
    "overlapping_fetches": OVERLAPPING_FETCHES,
    "weather_revisions": WEATHER_REVISIONS,
}


def _hourly_fragment(dataset: str, prefix: str) -> str:
    """CTEs `<prefix>_candidates` (readings of valid `dataset` documents,
    first position of each local hour) and `<prefix>_latest` (one row per
    location and hour, latest fetch winning)."""
    types = {name: ("BIGINT" if dtype.simpleString() == "bigint" else "DOUBLE") for name, dtype in HOURLY_MEASURES}
    arrays = ",\n    ".join(f"TRY_CAST(j->'$.hourly.{n}' AS {types[n]}[]) AS a_{n}" for n, _ in HOURLY_MEASURES)
    elements = ",\n    ".join(f"a_{n}[i + 1] AS {n}" for n, _ in HOURLY_MEASURES)
    return f""",
{prefix}_arrays AS (
  SELECT request_id, chunk, fetched_at, {_LOC},
    TRY_CAST(j->'$.hourly.time' AS VARCHAR[]) AS t,
    {arrays}
  FROM docs WHERE dataset = '{dataset}'
),
{prefix}_positions AS (SELECT *, unnest(range(coalesce(len(t), 0))) AS i FROM {prefix}_arrays),
{prefix}_parsed AS (
  SELECT *, CASE WHEN regexp_full_match(t[i + 1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}')
                 THEN try_strptime(t[i + 1], '%Y-%m-%dT%H:%M') END AS datetime
  FROM {prefix}_positions
),
{prefix}_first AS (
  SELECT *, row_number() OVER (PARTITION BY request_id, datetime ORDER BY i) AS nth
  FROM {prefix}_parsed WHERE datetime IS NOT NULL
),
{prefix}_candidates AS (
  SELECT request_id, chunk, fetched_at, {_LOC}, datetime,
    {elements}
  FROM {prefix}_first WHERE nth = 1
),
{prefix}_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {_LOC}, datetime ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM {prefix}_candidates
  ) WHERE rn = 1
)"""


_HOURLY = _hourly_fragment("weather_forecast", "forecast")

FORECAST_LATEST_PER_HOUR = (
    "WITH "
    + VALID_DOCUMENTS.strip()
    + _HOURLY
    + """,
forecast_rows AS (
  SELECT *, date_diff('day', CAST(chunk AS DATE), CAST(datetime AS DATE))::INTEGER AS lead_day FROM forecast_candidates
)
SELECT latitude, longitude, timezone, datetime, request_id, fetched_at, lead_day,
  temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m
FROM (
  SELECT *, row_number() OVER (PARTITION BY latitude, longitude, timezone, datetime
                               ORDER BY fetched_at DESC, request_id DESC) AS rn
  FROM forecast_rows
) WHERE rn = 1
"""
)

MEASURE_UNITS_CHECK = (
    "WITH "
    + VALID_DOCUMENTS.strip()
    + """,
units AS (
  SELECT DISTINCT request_id, 'daily' AS section, unnest(json_keys(j, '$.daily_units')) AS measure, j FROM docs
  WHERE json_type(j, '$.daily_units') = 'OBJECT'
  UNION ALL
  SELECT DISTINCT request_id, 'hourly' AS section, unnest(json_keys(j, '$.hourly_units')) AS measure, j FROM docs
  WHERE json_type(j, '$.hourly_units') = 'OBJECT'
),
labels AS (
  SELECT DISTINCT request_id, section, measure,
    json_extract_string(j, '$.' || section || '_units."' || measure || '"') AS unit
  FROM units WHERE measure <> 'time'
)
SELECT section, measure, coalesce(list_sort(list(DISTINCT unit) FILTER (WHERE unit IS NOT NULL)), []) AS units,
  count(DISTINCT request_id) AS n_documents
FROM labels GROUP BY section, measure
"""
)

STATEMENTS.update(
    {
        "forecast_latest_per_hour": FORECAST_LATEST_PER_HOUR,
        "measure_units_check": MEASURE_UNITS_CHECK,
    }
)
