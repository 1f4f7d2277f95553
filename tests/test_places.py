"""One history per place against a plain-Python version."""

from __future__ import annotations

import statistics
from collections import defaultdict

import pytest

from obslake import jobs
from obslake.config import DAILY_MEASURES
from tests import bruteforce as B
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_yearly_trends_by_place(spark, name, scratch_dir):
    root = data_dir(name)
    best, locations = {}, defaultdict(set)
    for r, doc in B.documents(B.rows(root, "weather_payloads")):
        if r["dataset"] == "weather_archive":
            place = B.loc_of(doc)[:3]
            locations[place].add(B.loc_of(doc))
            for _, _, day, reason, values in B.positions(r, doc, "daily", DAILY_MEASURES, B.parse_date):
                if reason is None:
                    order = r["fetched_at"], r["request_id"]
                    if (place, day) not in best or order > best[place, day][0]:
                        best[place, day] = order, values
    years = defaultdict(lambda: defaultdict(list))
    for (place, day), (_, values) in best.items():
        for measure, value in values.items():
            if value is not None:
                years[place, day.year][measure].append(value)
        years[place, day.year]["days"].append(day)
    rows = jobs.weather_place_merge(spark, root, scratch_dir).collect()
    assert len(rows) == len(years)
    assert name == "odd" or max(map(len, locations.values())) > 1
    for r in rows:
        place = r.latitude, r.longitude, r.timezone
        year = years[place, r.year]
        assert r.n_locations == len(locations[place])
        temperatures, rain = year["temperature_2m_mean"], year["rain_sum"]
        assert (r.yearly_avg_temp is None) == (not temperatures) and (r.yearly_total_rain is None) == (not rain)
        assert not temperatures or abs(r.yearly_avg_temp - statistics.fmean(temperatures)) < 0.00501
        assert not rain or abs(r.yearly_total_rain - sum(rain)) < 0.00501
    mapped = spark.read.parquet(f"{scratch_dir}/places/location_places")
    assert mapped.count() == sum(map(len, locations.values())) and mapped.select("place_id").distinct().count() == len(locations)
    assert spark.read.parquet(f"{scratch_dir}/places/daily_fact").count() == len(best)
