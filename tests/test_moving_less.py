"""Large inputs: what jobs sort, join and write stays small beside the responses. All responses are made up for these tests."""

from __future__ import annotations

import datetime as dt
import glob
import json

from pyspark.sql import functions as F

from obslake.plans import forecast
from obslake.plans import weather as W
from obslake.sources import bronze, replay, storage, tables
from tests.samples import SAMPLE_DOCS

PLACE = {k: v for k, v in SAMPLE_DOCS[0].items() if k not in ("daily", "hourly")}


def responses(spark, rows):
    """Landed rows of (request_id, dataset, chunk, document, fetched_at)."""
    url = "https://weather.example.invalid/v1?latitude=1.5&longitude=2.5&timezone=GMT"
    full = [(i, d, c, url, json.dumps(PLACE | doc), 200, 1, None, at) for i, d, c, doc, at in rows]
    return spark.createDataFrame(full, tables.WEATHER_PAYLOADS)


def test_archived_hours_without_forecasts_are_not_paired(spark):
    hours = lambda first, n: [(first + dt.timedelta(hours=i)).strftime("%Y-%m-%dT%H:%M") for i in range(n)]
    archive = {"hourly": {"time": hours(dt.datetime(2024, 1, 1), 400), "temperature_2m": [float(i) for i in range(400)]}}
    issued = {"hourly": {"time": hours(dt.datetime(2024, 1, 3), 24), "temperature_2m": [50.0] * 24}}
    payloads = responses(
        spark,
        [
            ("a", "weather_archive", "2024", archive, dt.datetime(2026, 1, 1)),
            ("f", "weather_forecast", "2024-01-03", issued, dt.datetime(2026, 1, 1)),
        ],
    )
    pairs = forecast.error_pairs(W.weather_forecast_hourly(payloads), W.weather_hourly_fact(payloads))
    assert sorted(r.err for r in pairs.collect()) == [50.0 - i for i in range(71, 47, -1)]
    assert "LeftSemi" in pairs._jdf.queryExecution().optimizedPlan().toString()


def test_stored_answers_stay_where_they_are(spark):
    """Only ids are sent to the responses, even when the tables they are found in are too large for that."""
    document = {"daily": {"time": ["2024-01-01"]}}
    stored = responses(spark, [(f"r{n}", "weather_archive", "2024", document, dt.datetime(2026, 1, 1, 0, n % 60, n // 60)) for n in range(600)])
    requests = stored.limit(1).select("request_id", "dataset", "chunk", "url")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 20000)
        answers = replay.weather(stored)(requests)
        assert "SortMergeJoin" not in answers._jdf.queryExecution().executedPlan().toString()
        assert [r.request_id for r in answers.collect()] == ["r599"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_copies_of_a_response_land_once(spark, scratch_dir):
    document = {"daily": {"time": ["2024-01-01"]}}
    row = lambda i, day: (i, "weather_archive", "2024", document, dt.datetime(2026, 1, day))
    rows = responses(spark, [row("a", 1), row("a", 2), row("a", 2), row("b", 1), row("c", 3), row("c", 3)])
    for _ in range(2):
        landed = bronze.land(spark, rows, f"{scratch_dir}/bronze", tables.WEATHER_PAYLOADS)
        assert sorted((r.request_id, r.fetched_at.day) for r in landed.collect()) == [("a", 2), ("b", 1), ("c", 3)]


def test_a_table_of_many_small_partitions_is_written_by_several_tasks(spark, scratch_dir):
    rows = spark.range(60).select(F.col("id").alias("location_id"), F.lit(1.0).alias("rain"))
    storage.write_table(rows, f"{scratch_dir}/gold", ("location_id",))
    files = [f.rsplit("/", 1)[-1] for f in glob.glob(f"{scratch_dir}/gold/*/*.parquet")]
    assert len(files) == 60 and len({name.split("-")[1] for name in files}) > 1


def test_months_without_forecasts_are_left_out_of_the_readings(spark):
    times = ["2024-01-31T23:00", "2024-02-01T00:00", "2024-02-29T23:00", "2024-03-01T00:00"]
    archive = {"hourly": {"time": times, "temperature_2m": [1.0, 2.0, 3.0, 4.0]}}
    issued = {"hourly": {"time": ["2024-02-10T00:00", "2024-02-29T23:00"], "temperature_2m": [5.0, 5.0]}}
    payloads = responses(
        spark,
        [
            ("a", "weather_archive", "2024", archive, dt.datetime(2026, 1, 1)),
            ("f", "weather_forecast", "2024-02-10", issued, dt.datetime(2026, 1, 1)),
        ],
    )
    forecasts = W.weather_forecast_hourly(payloads)
    readings = W.weather_hourly_fact(payloads, forecast.covered(forecasts))
    assert sorted(r.temperature_2m for r in readings.collect()) == [2.0, 3.0]
    assert [r.err for r in forecast.error_pairs(forecasts, readings).collect()] == [2.0]


def test_parsed_responses_are_stored_as_numbers(spark, scratch_dir):
    document = {
        "daily": {"time": ["2024-01-01", "2024-01-01", "2024-02-30"], "rain_sum": [1.5, 2.5, 3.5]},
        "hourly": {"time": ["2024-01-01T00:00", "2024-01-01T01:00"], "temperature_2m": [1.0, 4.0, 9.0]},
    }
    payloads = responses(spark, [("a", "weather_archive", "2024", document, dt.datetime(2026, 1, 1))])
    staged = storage.kept(W.staged_documents(W.parsed_payloads(payloads)), f"{scratch_dir}/staged", **storage.DOCUMENTS)
    assert not [f.name for s in ("daily", "hourly") for f in staged.schema[s].dataType if "string" in f.dataType.simpleString()]
    rows = lambda df, want: sorted(map(tuple, df.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
    assert rows(W.staged_daily_fact(staged), W.weather_daily_fact(payloads))
    assert rows(W.staged_hourly_fact(staged), W.weather_hourly_fact(payloads))
    reasons = [("daily", 1, "repeated_time"), ("daily", 2, "bad_time"), ("hourly", 2, "no_time")]
    assert sorted((r.section, r.position, r.reason) for r in W.staged_rejects(staged).collect()) == reasons
