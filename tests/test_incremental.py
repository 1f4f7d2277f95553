"""Updating the weather tables equals rebuilding them, also after a stop."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from obslake.plans import pipelines
from obslake.sources import storage, tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def landed(spark):
    root = data_dir("sf0.01")
    return tables.weather_payloads(spark, root), tables.dataset_specs(spark, root)


@pytest.fixture(scope="module")
def rebuilt(spark, landed):
    """Every table of a full refresh."""
    lake = storage.fresh_lake_root(spark)
    pipelines.weather_refresh(spark, *landed, lake)
    return stored(spark, landed[1], lake)


def stored(spark, specs, lake):
    return {name: spark.read.parquet(path) for name, path in pipelines.weather_paths(specs, lake).items()}


def split(landed, cutoff):
    payloads, specs = landed
    return payloads.where(F.col("fetched_at") < F.lit(cutoff)), payloads.where(F.col("fetched_at") >= F.lit(cutoff)), specs


def assert_equal(got, want):
    for name, table in want.items():
        other = got[name].select(*table.columns)
        # Sums in another order may differ in their last bits.
        rounded = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in table.dtypes]
        a, b = other.select(*rounded), table.select(*rounded)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_a_failed_merge_does_not_undo_a_rebuild(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/table"
    rows = spark.range(20).withColumn("year", F.lit(2020))
    storage.write_table(rows.limit(5), path, ("year",))
    monkeypatch.setattr(storage, "_apply", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        storage.replace(spark, rows.limit(7), path, ("year",))
    monkeypatch.undo()
    storage.write_table(rows, path, ("year",))
    storage.recover(spark, path, ("year",))
    assert spark.read.parquet(path).count() == 20
