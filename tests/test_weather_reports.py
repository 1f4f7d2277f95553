"""Weather reports against plain-Python versions over the sf0.1 tables."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict

import numpy as np
import pytest

from obslake import jobs
from obslake.config import LOC
from tests import bruteforce as B
from tests.conftest import data_dir

ROOT_SCALE = "sf0.1"


@pytest.fixture(scope="module")
def payloads():
    return B.rows(data_dir(ROOT_SCALE), "weather_payloads")


@pytest.fixture(scope="module")
def daily(payloads):
    return B.fact_rows(payloads, "daily")


@pytest.fixture(scope="module")
def hourly_rows(payloads):
    return B.fact_rows(payloads, "hourly")


def loc(r):
    return tuple(r[c] for c in LOC)


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def mean(values):
    values = [v for v in values if v is not None]
    return statistics.fmean(values) if values else None


def run(spark, name):
    return getattr(jobs, name)(spark, data_dir(ROOT_SCALE)).collect()


def test_monthly_climatology_and_anomaly(spark, daily):
    groups = defaultdict(list)
    for r in daily:
        groups[loc(r) + (r["date"].month,)].append(r)
    got = {loc(r) + (r["month"],): r for r in run(spark, "monthly_climatology")}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        g = got[key]
        assert close(g["mean_temp"], mean(r["temperature_2m_mean"] for r in rows))
        assert close(g["mean_precipitation"], mean(r["precipitation_sum"] for r in rows))
        assert g["n_days"] == len(rows) and g["n_years"] == len({r["date"].year for r in rows})
    anomalies = {loc(r) + (r["date"],): r for r in run(spark, "daily_anomaly")}
    assert len(anomalies) == len(daily)
    for r in daily:
        a = anomalies[loc(r) + (r["date"],)]
        normal = got[loc(r) + (r["date"].month,)]["mean_temp"]
        assert close(a["normal_temp"], normal)
        expect = None if r["temperature_2m_mean"] is None or normal is None else r["temperature_2m_mean"] - normal
        assert close(a["anomaly"], expect)


def test_calendar_month_records(spark, daily):
    monthly = defaultdict(list)
    for r in daily:
        monthly[(r["date"].month, r["date"].year) + loc(r)].append(r["temperature_2m_mean"])
    best = {}
    for (month, year, *place), temps in monthly.items():
        m = mean(temps)
        if m is None:
            continue
        order_key = (year, tuple((v is not None, v) for v in place))
        for record, k in (("warmest", -m), ("coldest", m)):
            cand = ((k, order_key), tuple(place), year, m)
            if (month, record) not in best or cand[0] < best[(month, record)][0]:
                best[(month, record)] = cand
    got = {(r["month"], r["record"]): r for r in run(spark, "calendar_month_records")}
    assert set(got) == set(best)
    for key, (_, place, year, m) in best.items():
        assert (loc(got[key]), got[key]["year"]) == (place, year)
        assert close(got[key]["monthly_avg_temp"], m)


def test_yearly_trends_year_over_year_and_slope(spark, daily):
    by_year = defaultdict(list)
    for r in daily:
        by_year[loc(r) + (r["date"].year,)].append(r)
    yearly = {loc(r) + (r["year"],): r for r in run(spark, "climate_trends_yearly")}
    assert set(yearly) == set(by_year)
    for key, rows in by_year.items():
        months = defaultdict(list)
        for r in rows:
            months[r["date"].month].append(r["temperature_2m_mean"])
        means = {m: mean(v) for m, v in months.items() if mean(v) is not None}
        hottest = min(means, key=lambda m: (-means[m], m)) if means else None
        coldest = min(means, key=lambda m: (means[m], m)) if means else None
        assert (yearly[key]["hottest_month"], yearly[key]["coldest_month"]) == (hottest, coldest)
    yoy = {loc(r) + (r["year"],): r for r in run(spark, "climate_year_over_year")}
    assert set(yoy) == set(yearly)
    for key, r in yoy.items():
        prev = yearly.get(key[:-1] + (key[-1] - 1,))
        for metric, delta in (("yearly_avg_temp", "delta_avg_temp"), ("yearly_total_rain", "delta_total_rain")):
            if prev is None or prev[metric] is None or yearly[key][metric] is None:
                assert r[delta] is None
            else:
                assert abs(r[delta] - (yearly[key][metric] - prev[metric])) <= 0.005 + 1e-9
    slopes = {loc(r): r for r in run(spark, "climate_trend_slope")}
    per_loc = defaultdict(dict)
    for key, rows in by_year.items():
        y = mean(r["temperature_2m_mean"] for r in rows)
        if y is not None:
            per_loc[key[:-1]][key[-1]] = y
    assert set(slopes) == set(per_loc)
    for place, ys in per_loc.items():
        s = slopes[place]
        assert s["n_years"] == len(ys) and (s["first_year"], s["last_year"]) == (min(ys), max(ys))
        if len(ys) < 2:
            assert s["slope_per_year"] is None
        else:
            xs = sorted(ys)
            expect = np.polyfit(np.array(xs, dtype=float), np.array([ys[x] for x in xs]), 1)[0]
            assert math.isclose(s["slope_per_year"], expect, rel_tol=1e-6, abs_tol=1e-9)


def test_hourly_rollup_gap_report_and_reconciliation(spark, hourly_rows, daily):
    days = defaultdict(list)
    for r in hourly_rows:
        days[loc(r) + (r["datetime"].date(),)].append(r)
    rollup = {loc(r) + (r["date"],): r for r in run(spark, "hourly_to_daily_rollup")}
    assert set(rollup) == set(days)
    for key, rows in days.items():
        temps = [r["temperature_2m"] for r in rows if r["temperature_2m"] is not None]
        g = rollup[key]
        assert g["n_hours"] == len(rows)
        assert close(g["min_temp"], min(temps) if temps else None) and close(g["max_temp"], max(temps) if temps else None)
        assert close(g["mean_humidity"], mean(r["relative_humidity_2m"] for r in rows))
    gaps = {loc(r) + (r["date"],): r for r in run(spark, "hourly_gap_report")}
    expect_gaps = {k: sorted(set(range(24)) - {r["datetime"].hour for r in v}) for k, v in days.items()}
    assert set(gaps) == {k for k, v in expect_gaps.items() if v}
    for key, g in gaps.items():
        assert g["missing_hours"] == expect_gaps[key] and g["n_hours"] == 24 - len(expect_gaps[key])
    recon = {loc(r) + (r["date"],): r for r in run(spark, "daily_hourly_reconciliation")}
    daily_keys = {loc(r) + (r["date"],): r for r in daily}
    assert set(recon) == set(daily_keys) & set(days)
    for key, r in recon.items():
        d = daily_keys[key]
        assert close(r["daily_max"], d["temperature_2m_max"]) and close(r["hourly_max"], rollup[key]["max_temp"])


def test_forecast_latest_and_skill(spark, payloads, hourly_rows):
    fc = B.forecast_rows(payloads)
    latest = {}
    for r in fc:
        key = (r["latitude"], r["longitude"], r["timezone"], r["datetime"])
        if key not in latest or (r["fetched_at"], r["request_id"]) > (latest[key]["fetched_at"], latest[key]["request_id"]):
            latest[key] = r
    got = {(r["latitude"], r["longitude"], r["timezone"], r["datetime"]): r for r in run(spark, "forecast_latest_per_hour")}
    assert set(got) == set(latest)
    assert all(got[k]["request_id"] == v["request_id"] and close(got[k]["temperature_2m"], v["temperature_2m"]) for k, v in latest.items())
    archive = defaultdict(list)
    for r in hourly_rows:
        if r["temperature_2m"] is not None:
            archive[(r["latitude"], r["longitude"], r["timezone"], r["datetime"])].append(r["temperature_2m"])
    errs = defaultdict(list)
    for r in fc:
        key = (r["latitude"], r["longitude"], r["timezone"], r["datetime"])
        if r["temperature_2m"] is not None and key in archive:
            errs[r["lead_day"]].append(r["temperature_2m"] - statistics.fmean(archive[key]))
    skill = {r["lead_day"]: r for r in run(spark, "forecast_vs_archive_error")}
    assert set(skill) == set(errs)
    for lead, e in errs.items():
        assert skill[lead]["n_pairs"] == len(e)
        assert close(skill[lead]["bias"], statistics.fmean(e))
        assert close(skill[lead]["mean_abs_error"], statistics.fmean(abs(x) for x in e))


def test_site_location_map_and_missing_requests(spark, payloads):
    import urllib.parse

    root = data_dir(ROOT_SCALE)
    sites = B.rows(root, "weather_sites")
    docs = []
    for r, doc in B.documents(payloads):
        if r["dataset"] != "weather_archive":
            continue
        q = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(r["url"]).query))
        docs.append((r, B.loc_of(doc), q))
    expect = defaultdict(set)
    for s in sites:
        tz = s["timezone"] if s["timezone"] is not None else "America/Bogota"
        for r, place, q in docs:
            if float(q["latitude"]) == s["latitude"] and float(q["longitude"]) == s["longitude"] and q.get("timezone") == tz:
                expect[(s["site_id"],) + place].add(r["request_id"])
    got = {(r["site_id"],) + loc(r): r for r in run(spark, "site_location_map")}
    assert set(got) == set(expect)
    assert all(got[k]["n_documents"] == len(v) for k, v in expect.items())
    requests = {(r["site_id"], r["year"]): r for r in run(spark, "weather_backfill_requests")}
    missing = {(r["site_id"], r["year"]) for r in run(spark, "missing_backfill_requests")}
    landed = set()
    for key, req in requests.items():
        for r, place, q in docs:
            if (
                r["chunk"] == req["chunk"]
                and float(q["latitude"]) == req["latitude"]
                and float(q["longitude"]) == req["longitude"]
                and B.parse_date(q.get("end_date")) is not None
                and B.parse_date(q["end_date"]) >= req["end_date"]
            ):
                landed.add(key)
    assert missing == set(requests) - landed


def test_hour_of_day_profile(spark, hourly_rows):
    groups = defaultdict(list)
    for r in hourly_rows:
        groups[loc(r) + (r["datetime"].hour,)].append(r)
    got = {loc(r) + (r["hour"],): r for r in run(spark, "hour_of_day_profile")}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        g = got[key]
        assert close(g["avg_temp_by_hour"], mean(r["temperature_2m"] for r in rows))
        assert close(g["avg_wind_by_hour"], mean(r["wind_speed_10m"] for r in rows))
        precip = [r["precipitation"] for r in rows if r["precipitation"] is not None]
        assert close(g["total_precipitation_by_hour"], math.fsum(precip) if precip else None)


def test_wet_day_percentiles_within_allowed_error(spark, daily):
    groups = defaultdict(list)
    for r in daily:
        if r["precipitation_sum"] is not None and r["precipitation_sum"] > 0:
            groups[loc(r) + (r["date"].year,)].append(r["precipitation_sum"])
    got = {loc(r) + (r["year"],): r for r in run(spark, "approx_wet_day_percentiles")}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["n"] == n
        for p, name in ((0.5, "p50"), (0.95, "p95")):
            ranks = [i + 1 for i, v in enumerate(values) if v == got[key][name]]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.01 * n


def test_forecast_hourly_rows(spark, payloads):
    want = {(r["request_id"], r["datetime"]): r for r in B.forecast_rows(payloads)}
    got = {(r["request_id"], r["datetime"]): r for r in run(spark, "weather_forecast_hourly")}
    chunks = {p["request_id"]: p["chunk"] for p in payloads}
    assert set(got) == set(want)
    for (request_id, when), r in want.items():
        g = got[(request_id, when)]
        assert g["lead_day"] == r["lead_day"] and close(g["temperature_2m"], r["temperature_2m"])
        assert g["issue_date"] == dt.date.fromisoformat(chunks[request_id])


def test_units_check_and_dimensions(spark, payloads, daily, hourly_rows):
    units = defaultdict(set)
    docs = defaultdict(set)
    for r, doc in B.documents(payloads):
        for section in ("daily", "hourly"):
            for measure, unit in (doc.get(f"{section}_units") or {}).items():
                if measure == "time":
                    continue
                docs[(section, measure)].add(r["request_id"])
                if unit is not None:
                    units[(section, measure)].add(unit)
    got = {(r["section"], r["measure"]): r for r in run(spark, "measure_units_check")}
    assert set(got) == set(docs)
    assert all(got[k]["units"] == sorted(units[k]) and got[k]["n_documents"] == len(v) for k, v in docs.items())
    dates = {r["date_id"]: r for r in run(spark, "date_dimension")}
    assert set(dates) == {int(r["date"].strftime("%Y%m%d")) for r in daily}
    assert all(d["day_of_week"] == (d["date"].isoweekday() % 7) + 1 and d["quarter"] == (d["month"] - 1) // 3 + 1 for d in dates.values())
    hours = {r["datetime_id"]: r for r in run(spark, "datetime_dimension")}
    assert set(hours) == {int(r["datetime"].strftime("%Y%m%d%H")) for r in hourly_rows}
    assert all(h["timestamp"] == h["datetime"] and h["date"] == h["datetime"].date() for h in hours.values())


def test_hourly_anomaly_and_bias_by_hour(spark, payloads, hourly_rows):
    normals = defaultdict(list)
    for r in hourly_rows:
        normals[loc(r) + (r["datetime"].month, r["datetime"].hour)].append(r["temperature_2m"])
    got = {loc(r) + (r["datetime"],): r for r in run(spark, "hourly_anomaly")}
    assert len(got) == len(hourly_rows)
    for r in hourly_rows:
        g = got[loc(r) + (r["datetime"],)]
        normal = mean(normals[loc(r) + (r["datetime"].month, r["datetime"].hour)])
        assert close(g["normal_temp"], normal)
        assert close(g["anomaly"], None if r["temperature_2m"] is None or normal is None else r["temperature_2m"] - normal)
    archive = defaultdict(list)
    for r in hourly_rows:
        if r["temperature_2m"] is not None:
            archive[(r["latitude"], r["longitude"], r["timezone"], r["datetime"])].append(r["temperature_2m"])
    errs = defaultdict(list)
    for r in B.forecast_rows(payloads):
        key = (r["latitude"], r["longitude"], r["timezone"], r["datetime"])
        if r["temperature_2m"] is not None and key in archive:
            errs[(r["lead_day"], r["datetime"].hour)].append(r["temperature_2m"] - statistics.fmean(archive[key]))
    bias = {(r["lead_day"], r["hour"]): r for r in run(spark, "forecast_bias_by_hour")}
    assert set(bias) == set(errs)
    assert all(bias[k]["n_pairs"] == len(v) and close(bias[k]["bias"], statistics.fmean(v)) for k, v in errs.items())
