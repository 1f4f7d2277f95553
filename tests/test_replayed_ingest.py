"""Ingest runs that stored responses answer, against plain-Python versions over the same tables."""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET
from collections import defaultdict
from urllib.parse import parse_qs, urlsplit

import pytest

from obslake import jobs
from obslake.config import DAILY_MEASURES, DAILY_NAMES
from obslake.plans import climate
from obslake.plans import weather as W
from obslake.sources import replay, storage, tables
from tests import bruteforce as B
from tests.conftest import data_dir

DEFAULTS = {"latitude": 4.624335, "longitude": -74.063644, "timezone": "America/Bogota"}


def place_of_site(site):
    return tuple(site[k] if site[k] is not None else d for k, d in DEFAULTS.items())


def place_of_url(url):
    query = parse_qs(urlsplit(url).query)
    return float(query["latitude"][0]), float(query["longitude"][0]), query.get("timezone", [None])[0]


def latest(rows):
    return max(rows, key=lambda r: (r["fetched_at"], r["request_id"]))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_weather_ingest_uses_the_answers_alone(spark, name):
    root = data_dir(name)
    stored = defaultdict(list)
    for r in B.rows(root, "weather_payloads"):
        if r["status"] == 200 and r["dataset"] == "weather_archive":
            stored[(r["chunk"], *place_of_url(r["url"]))].append(r)
    specs = {s["dataset"]: dict(s["filters"]) for s in B.rows(root, "dataset_specs")}
    wanted = {(year, *place_of_site(s)) for s in B.rows(root, "weather_sites") for year in specs["weather_archive"]["time"]}
    answers = {latest(stored[key])["request_id"] for key in wanted if key in stored}
    payloads = tables.weather_payloads(spark, root)
    want = climate.climate_trends_yearly(W.weather_daily_fact(payloads.where(payloads.request_id.isin(list(answers)))))
    lake = storage.fresh_lake_root(spark)
    got = jobs.weather_ingest(spark, root, lake_root=lake)
    assert got.columns == want.columns and got.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    landed = spark.read.parquet(f"{lake}/data/raw/weather")
    assert sorted(r[0] for r in landed.select("request_id").collect()) == sorted(answers)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_forecast_ingest_takes_each_sites_latest_answer(spark, name):
    root = data_dir(name)
    stored = defaultdict(list)
    for r, doc in B.documents(B.rows(root, "weather_payloads")):
        if r["dataset"] == "weather_forecast":
            stored[place_of_url(r["url"])].append({**r, "doc": doc})
    want = {}
    for site in B.rows(root, "weather_sites"):
        if place_of_site(site) in stored:
            r = latest(stored[place_of_site(site)])
            issue = dt.date.fromisoformat(r["chunk"])
            for _, _, day, reason, values in B.positions(r, r["doc"], "daily", DAILY_MEASURES, B.parse_date):
                if reason is None:
                    want[site["site_id"], day] = (r["request_id"], issue, (day - issue).days, *values.values())
    lake = storage.fresh_lake_root(spark)
    rows = jobs.forecast_ingest(spark, root, lake_root=lake).collect()
    columns = ["request_id", "issue_date", "lead_day", *DAILY_NAMES]
    assert len(rows) == len(want) and {(r.site_id, r.date): tuple(r[c] for c in columns) for r in rows} == want


def test_replay_matches_numbers_not_texts(spark):
    row = ("r", "weather_archive", "2024", "https://w.example.invalid?latitude=1.50&longitude=2&timezone=Europe%2FOslo", "{}", 200, 1, None, dt.datetime(2026, 1, 1))
    stored = spark.createDataFrame([row], tables.WEATHER_PAYLOADS)
    asked = stored.selectExpr("'q' request_id", "dataset", "chunk", "'https://x?latitude=1.5&longitude=2.0&timezone=Europe/Oslo' url")
    assert replay.weather(stored)(asked).count() == 1
