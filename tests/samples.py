"""Small made-up weather and statistics responses for tests.

All values are invented for the tests; hosts and ids are placeholders.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from obslake.sources import tables

# Two places sharing dates; the second has a null elevation, a null rain
# reading and no hourly section.
SAMPLE_DOCS = [
    {
        "latitude": 4.5,
        "longitude": -74.0,
        "timezone": "America/Bogota",
        "timezone_abbreviation": "GMT-5",
        "utc_offset_seconds": -18000,
        "elevation": 2500.0,
        "daily": {
            "time": ["2024-01-01", "2024-01-02", "2024-02-01"],
            "temperature_2m_mean": [10.0, 14.0, 20.0],
            "rain_sum": [1.0, 3.0, 0.0],
            "snowfall_sum": [0.0, 0.0, 0.0],
            "precipitation_sum": [1.0, 3.0, 0.0],
            "wind_speed_10m_max": [5.0, 7.0, 9.0],
        },
        "hourly_units": {"time": "iso8601", "temperature_2m": "°C", "relative_humidity_2m": "%"},
        "hourly": {
            "time": ["2024-01-01T00:00", "2024-01-01T01:00", "2024-01-02T00:00"],
            "temperature_2m": [8.0, 7.0, 11.0],
            "relative_humidity_2m": [90, 92, 81],
        },
    },
    {
        "latitude": 60.0,
        "longitude": 10.5,
        "timezone": "Europe/Oslo",
        "timezone_abbreviation": "GMT+1",
        "utc_offset_seconds": 3600,
        "elevation": None,
        "daily": {
            "time": ["2024-01-01", "2024-01-02", "2024-02-01"],
            "temperature_2m_mean": [4.0, 6.0, -2.0],
            "rain_sum": [0.0, 2.0, None],
            "snowfall_sum": [1.0, 0.5, 3.0],
            "precipitation_sum": [1.0, 2.5, 3.0],
            "wind_speed_10m_max": [10.0, 20.0, 30.0],
        },
    },
]

COLUMNS = "request_id string, dataset string, chunk string, url string, payload string, status int, attempts int, error string, fetched_at timestamp_ntz"


def payload_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (request_id, dataset, chunk, payload, status, fetched_at)."""
    data = [
        (rid, ds, chunk, f"https://weather.example.invalid/{rid}", payload, status, 1, None if status == 200 else "HTTP error", ts)
        for rid, ds, chunk, payload, status, ts in rows
    ]
    return spark.createDataFrame(data, tables.WEATHER_PAYLOADS)


def sample_payloads(spark: SparkSession) -> DataFrame:
    ts = dt.datetime(2026, 1, 5, 12, 0)
    return payload_rows(
        spark,
        [(f"r{i}", "weather_archive", "2024", json.dumps(doc), 200, ts) for i, doc in enumerate(SAMPLE_DOCS)],
    )
