"""Reading responses stored as plain files."""

from __future__ import annotations

import gzip
import json
import os
from obslake.plans import weather as W
from obslake.sources import files
from tests.samples import SAMPLE_DOCS


def test_weather_files_give_the_same_fact(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "dataset=weather_archive", "chunk=2024")
    os.makedirs(folder)
    for i, doc in enumerate(SAMPLE_DOCS):
        with open(os.path.join(folder, f"r{i}.json"), "w") as fh:
            fh.write(json.dumps(doc, indent=2))
    payloads = files.weather_files(spark, scratch_dir)
    assert {r["dataset"] for r in payloads.collect()} == {"weather_archive"}
    daily = W.weather_daily_fact(payloads)
    assert daily.count() == 6
    assert W.weather_rejects(payloads).count() == 0
