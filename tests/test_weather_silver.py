"""Weather silver tables against their plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from obslake.config import DAILY_NAMES, HOURLY_NAMES, LOC
from obslake.plans import weather as W
from obslake.sources import tables
from tests import bruteforce as B
from tests.conftest import data_dir
from tests.samples import SAMPLE_DOCS, payload_rows

SCALES = ["sf0.001", "sf0.01", "sf0.1", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_daily_fact_matches_row_by_row_version(spark, scale):
    root = data_dir(scale)
    payloads = tables.weather_payloads(spark, root)
    got = {
        tuple(r[c] for c in LOC) + (r["date"],): {m: r[m] for m in DAILY_NAMES}
        for r in W.weather_daily_fact(payloads).collect()
    }
    want = B.fact(B.rows(root, "weather_payloads"), "daily")
    assert got.keys() == want.keys()
    for key, values in want.items():
        for m in DAILY_NAMES:
            assert B.same_float(got[key][m], values[m]), (key, m)


@pytest.mark.parametrize("scale", SCALES)
def test_hourly_fact_matches_row_by_row_version(spark, scale):
    root = data_dir(scale)
    payloads = tables.weather_payloads(spark, root)
    got = {
        tuple(r[c] for c in LOC) + (r["datetime"],): {m: r[m] for m in HOURLY_NAMES}
        for r in W.weather_hourly_fact(payloads).collect()
    }
    want = B.fact(B.rows(root, "weather_payloads"), "hourly")
    assert got.keys() == want.keys()
    for key, values in want.items():
        for m in HOURLY_NAMES:
            assert B.same_float(got[key][m], values[m]), (key, m)


@pytest.mark.parametrize("scale", SCALES)
def test_rejects_match_row_by_row_version(spark, scale):
    root = data_dir(scale)
    got = {tuple(r) for r in W.weather_rejects(tables.weather_payloads(spark, root)).collect()}
    assert got == B.rejects(B.rows(root, "weather_payloads"))


def test_fact_grain_is_unique_and_ids_resolve(spark):
    payloads = tables.weather_payloads(spark, data_dir("odd"))
    daily = W.weather_daily_fact(payloads)
    assert daily.count() == daily.select("location_id", "date_id").distinct().count()
    dim = W.location_dimension(payloads)
    assert dim.count() == dim.select("location_id").distinct().count()
    assert daily.join(dim, "location_id", "left_anti").count() == 0


def test_hourly_rows_do_not_depend_on_session_zone(spark):
    payloads = tables.weather_payloads(spark, data_dir("sf0.01"))
    columns = ["location_id", "datetime_id", "datetime", "temperature_2m", "year", "month"]
    before = sorted(map(tuple, W.weather_hourly_fact(payloads).select(*columns).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = sorted(map(tuple, W.weather_hourly_fact(payloads).select(*columns).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_latest_hours_are_found_by_month(spark):
    """Made-up fetches of one place that overlap in part, with copies, repeated and unreadable times, and half hours."""
    start = dt.datetime(2024, 1, 30, 20)
    rows = []
    for n, (first, hours, minutes) in enumerate([(0, 60, 60), (10, 5, 60), (0, 30, 30), (40, 50, 60), (10, 5, 60), (0, 0, 60)]):
        times = [(start + dt.timedelta(hours=first, minutes=minutes * i)).strftime("%Y-%m-%dT%H:%M") for i in range(hours)]
        times += times[:2] + ["soon", None]
        hourly = {"time": times, "temperature_2m": [100.0 * n + i for i in range(len(times) + 1)], "relative_humidity_2m": [n] * 3}
        row = (f"r{n}", "weather_archive", "2024", json.dumps(SAMPLE_DOCS[0] | {"hourly": hourly}), 200, dt.datetime(2026, 1, 1 + n % 4))
        rows += [row] * (1 + n % 2)
    payloads = payload_rows(spark, rows)
    got = W.weather_hourly_fact(payloads)
    want = W.merge_hourly(W.hourly_candidates(payloads))
    assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert got.count() > 90
    sorts = [line for line in got._jdf.queryExecution().executedPlan().toString().splitlines() if " Sort [" in line]
    assert sorts and not any("datetime" in line for line in sorts)
