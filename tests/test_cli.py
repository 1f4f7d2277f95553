"""The command-line entry."""

from __future__ import annotations

import os

from obslake.__main__ import job_names, main
from tests.conftest import data_dir


def test_lists_every_job_and_writes_output(spark, scratch_dir):
    assert {"weather_daily_fact", "demographic_indicators", "weather_refresh"} <= set(job_names())
    out = os.path.join(scratch_dir, "trends")
    assert main(["climate_trends_monthly", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
