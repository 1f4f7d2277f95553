"""Spark jobs against the DuckDB statements of their results."""

from __future__ import annotations

import math

import duckdb
import pytest

from obslake import jobs
from obslake.plans.duckdb_sql import STATEMENTS
from tests.conftest import data_dir

VIEWS = ("weather_payloads", "weather_sites", "sdmx_payloads", "dataset_specs")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_duckdb_statement(spark, name, scale):
    root = data_dir(scale)
    got = sorted((tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, root).collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in duck_rows(root, STATEMENTS[name])), key=repr)
    assert len(got) == len(want)
    assert got == want
