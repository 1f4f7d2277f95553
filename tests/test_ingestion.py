"""Requests, fetching, landing, refresh and merges."""

from __future__ import annotations

import datetime as dt

import pytest

from obslake import jobs
from obslake.config import DAILY_NAMES, LOC
from obslake.plans import model, pipelines
from obslake.plans import weather as W
from obslake.sources import bronze, fetch, requests, storage, tables
from tests.conftest import data_dir
from tests.samples import payload_rows


def test_backfill_requests_follow_as_of(spark):
    root = data_dir("sf0.01")
    sites = spark.createDataFrame(
        [(1, None, None, None), (2, 5.0, 6.0, "Europe/Oslo")],
        "site_id bigint, latitude double, longitude double, timezone string",
    )
    specs = tables.dataset_specs(spark, root)
    reqs = requests.weather_backfill_requests(sites, specs, dt.date(2024, 3, 5))
    rows = {(r["site_id"], r["year"]): r for r in reqs.collect()}
    years = sorted({y for _, y in rows})
    assert years[-1] == 2024 and 2025 not in years
    r = rows[(1, 2024)]
    assert (r["latitude"], r["longitude"], r["timezone"]) == (4.624335, -74.063644, "America/Bogota")
    assert (r["start_date"], r["end_date"]) == (dt.date(2024, 1, 1), dt.date(2024, 3, 5))
    assert rows[(2, 2023)]["end_date"] == dt.date(2023, 12, 31)
    assert rows[(2, 2023)]["chunk"] == "2023"
    ids = [r["request_id"] for r in rows.values()]
    assert len(set(ids)) == len(ids)
    again = {(r["site_id"], r["year"]): r["request_id"] for r in reqs.collect()}
    assert again == {k: v["request_id"] for k, v in rows.items()}


def test_sdmx_requests_carry_filters(spark):
    specs = spark.createDataFrame(
        [("demo_r_pjanind3", "https://stats.example.invalid/sdmx", "XML", {"geo": ["AA1", "AA2"], "freq": ["A"], "unit": [], "time": ["2020", "2021"]}, "r", "s", "g")],
        tables.DATASET_SPECS,
    )
    rows = {r["chunk"]: r for r in requests.sdmx_requests(specs).collect()}
    assert set(rows) == {"AA1", "AA2"}
    assert rows["AA1"]["endpoint"] == "https://stats.example.invalid/sdmx/ESTAT/demo_r_pjanind3/1.0/*.*.*.*"
    assert rows["AA1"]["params"] == {"compress": "true", "c[freq]": "A", "c[TIME_PERIOD]": "2020,2021", "c[geo]": "AA1"}
    no_geo = spark.createDataFrame(
        [("demo_r_pjanind3", "https://s.example.invalid", "XML", {"geo": []}, "r", "s", "g")], tables.DATASET_SPECS
    )
    only = requests.sdmx_requests(no_geo).collect()
    assert [(r["chunk"], r["params"]) for r in only] == [("all", {"compress": "true"})]


def test_fetch_retries_only_retryable_failures(spark):
    calls = {}

    def replay(url, timeout):
        # Made-up service answers for the test.
        n = calls[url] = calls.get(url, 0) + 1
        if url.endswith("flaky"):
            return (500, b"") if n < 3 else (200, b"{}")
        if url.endswith("missing"):
            return 404, b"not found"
        raise OSError("connection refused")

    reqs = spark.createDataFrame([("a", "https://x.invalid/flaky"), ("b", "https://x.invalid/missing"), ("c", "https://x.invalid/down")], "request_id string, url string")
    got = {
        r["request_id"]: (r["payload"], r["status"], r["attempts"])
        for r in fetch.fetch(reqs, replay, backoff=0.0, partitions=1).collect()
    }
    assert got["a"] == ("{}", 200, 3)
    assert got["b"] == (None, 404, 1)
    assert got["c"] == (None, None, 3)


def test_landing_keeps_landed_rows_and_ignores_failures(spark, scratch_dir):
    ts = dt.datetime(2026, 1, 1)
    first = payload_rows(spark, [("a", "weather_archive", "2024", '{"x":1}', 200, ts), ("b", "weather_archive", "2023", '{"x":2}', 200, ts)])
    path = f"{scratch_dir}/bronze"
    bronze.land(spark, first, path, tables.WEATHER_PAYLOADS)
    second = payload_rows(
        spark,
        [
            ("a", "weather_archive", "2024", '{"x":1}', 200, ts),
            ("c", "weather_archive", "2024", '{"x":3}', 200, ts),
            ("b", "weather_archive", "2023", None, 500, ts),
        ],
    )
    landed = bronze.land(spark, second, path, tables.WEATHER_PAYLOADS)
    rows = sorted((r["request_id"], r["payload"]) for r in landed.collect())
    assert rows == [("a", '{"x":1}'), ("b", '{"x":2}'), ("c", '{"x":3}')]
    again = bronze.land(spark, second, path, tables.WEATHER_PAYLOADS)
    assert sorted((r["request_id"], r["payload"]) for r in again.collect()) == rows


def test_refresh_stops_on_unresolved_failure(spark, scratch_dir):
    root = data_dir("sf0.001")
    ts = dt.datetime(2026, 1, 1)
    staged = payload_rows(spark, [("f", "weather_archive", "2024", None, 503, ts)])
    with pytest.raises(pipelines.RefreshStopped):
        pipelines.weather_refresh(spark, tables.weather_payloads(spark, root), tables.dataset_specs(spark, root), scratch_dir, staged=staged)
    assert not storage.exists(spark, f"{scratch_dir}/data")


def test_refresh_rerun_gives_identical_tables(spark, scratch_dir):
    root = data_dir("sf0.001")
    args = (tables.weather_payloads(spark, root), tables.dataset_specs(spark, root), scratch_dir)
    first = dict(pipelines.weather_refresh(spark, *args).collect())
    fact_path = storage.resolve(scratch_dir, "data/silver/weather") + "/weather_daily_fact"
    before = spark.read.parquet(fact_path).collect()
    second = dict(pipelines.weather_refresh(spark, *args).collect())
    assert first == second
    assert sorted(map(tuple, spark.read.parquet(fact_path).collect())) == sorted(map(tuple, before))
    assert first["weather_daily_fact"] == jobs.weather_daily_fact(spark, root).count()


def test_fact_upsert_equals_rebuild_for_any_cutoff(spark, scratch_dir):
    root = data_dir("sf0.01")
    payloads = tables.weather_payloads(spark, root)
    want = sorted(map(tuple, jobs.weather_daily_fact(spark, root).select(*LOC, "date", *DAILY_NAMES).collect()))
    for i, cutoff in enumerate((dt.datetime(2026, 3, 1), dt.datetime(2026, 10, 1))):
        fact_path, loc_path = f"{scratch_dir}/{i}/fact", f"{scratch_dir}/{i}/loc"
        before = payloads.where(payloads.fetched_at < cutoff)
        storage.write_table(W.merge_daily(W.daily_candidates(before), keep_source=True), fact_path, ("year", "month"))
        storage.write_table(W.location_dimension(before), loc_path)
        merged = pipelines.upsert_daily_fact(spark, fact_path, loc_path, payloads.where(payloads.fetched_at >= cutoff))
        assert sorted(map(tuple, merged.select(*LOC, "date", *DAILY_NAMES).collect())) == want
        assert spark.read.parquet(loc_path).count() == jobs.location_dimension(spark, root).count()


def test_model_recovers_an_exact_linear_relation(spark):
    # Made-up daily series where tomorrow's mean is an exact linear function
    # of today's features, plus a held-out tail.
    rows = []
    temps = [10.0, 11.0]
    for i in range(400):
        d = dt.date(2020, 1, 1) + dt.timedelta(days=i)
        t0, t1 = temps[-1], temps[-2]
        tmax, tmin, precip = t0 + 3 + (i % 5), t0 - 2 - (i % 3), float(i % 7)
        rows.append((1, 1.0, 1.0, "GMT", "GMT", 0, 0.0, d, t0, tmax, tmin, precip))
        temps.append(0.5 * t0 + 0.2 * t1 + 0.1 * tmax + 0.05 * precip + 2.0)
    daily = spark.createDataFrame(
        rows,
        "location_id bigint, latitude double, longitude double, timezone string, timezone_abbreviation string,"
        " utc_offset_seconds bigint, elevation double, date date, temperature_2m_mean double,"
        " temperature_2m_max double, temperature_2m_min double, precipitation_sum double",
    )
    out = model.next_day_temperature_model(daily).collect()
    assert len(out) == 1
    r = out[0]
    assert r["n_train"] > 300 and r["n_test"] > 60
    assert r["rmse_test"] < 0.01 < r["rmse_persistence"]
    coef = dict(zip(r["terms"], r["coefficients"]))
    assert abs(coef["temp_mean"] - 0.5) < 0.01 and abs(coef["temp_mean_lag1"] - 0.2) < 0.01


def test_fact_upsert_into_empty_location(spark, scratch_dir):
    root = data_dir("sf0.001")
    payloads = tables.weather_payloads(spark, root)
    merged = pipelines.upsert_daily_fact(spark, f"{scratch_dir}/fact", f"{scratch_dir}/loc", payloads)
    assert merged.count() == jobs.weather_daily_fact(spark, root).count()
    stored = spark.read.parquet(f"{scratch_dir}/loc")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, jobs.location_dimension(spark, root).collect()))


def test_forecast_applies_the_trained_relation(spark):
    # Made-up series with an exact linear next-day relation.
    rows = []
    temps = [10.0, 11.0]
    for i in range(300):
        d = dt.date(2021, 1, 1) + dt.timedelta(days=i)
        t0, t1 = temps[-1], temps[-2]
        tmax, tmin, precip = t0 + 3 + (i % 5), t0 - 2 - (i % 3), float(i % 7)
        rows.append((7, 1.0, 1.0, "GMT", "GMT", 0, 0.0, d, t0, tmax, tmin, precip))
        temps.append(0.5 * t0 + 0.2 * t1 + 0.1 * tmax + 0.05 * precip + 2.0)
    daily = spark.createDataFrame(
        rows,
        "location_id bigint, latitude double, longitude double, timezone string, timezone_abbreviation string,"
        " utc_offset_seconds bigint, elevation double, date date, temperature_2m_mean double,"
        " temperature_2m_max double, temperature_2m_min double, precipitation_sum double",
    )
    out = model.next_day_forecast(daily, model.next_day_temperature_model(daily)).collect()
    assert len(out) == 1
    r = out[0]
    assert r["based_on"] == dt.date(2021, 1, 1) + dt.timedelta(days=299)
    assert r["forecast_date"] == r["based_on"] + dt.timedelta(days=1)
    assert abs(r["temperature_2m_mean"] - temps[-1]) < 0.01
