"""Unusual but ordinary input: stray white space, whole numbers with decimals, self-closing elements, refetches and
overwrites that break off. All documents are made up."""

import datetime as dt
import http.client

import pytest

from obslake.plans import pipelines
from obslake.plans import weather as W
from obslake.sources import bronze, fetch, storage, tables

T0 = dt.datetime(2026, 1, 1)


def landed(spark, payloads, dataset="weather_archive"):
    rows = [(str(i), dataset, "2024", "u", p, 200, 1, None, T0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, tables.WEATHER_PAYLOADS)


@pytest.mark.parametrize(
    ("payload", "valid"),
    [
        ('\n {"latitude": 1.5}\n', True),
        ('{"utc_offset_seconds": -18000.0, "elevation": "12"}', True),
        ('{"latitude": 1}{"latitude": 2}', False),
        ('{"latitude": 1} x}', False),
        ('{"hourly": {"time": ["2024-01-01T00:00"], "step": 900}}', True),
        ('{"hourly": [1, 2]}', True),
        ('{"latitude": 1},"x":{"b":2}', False),
        ('{"latitude": 1},{"latitude": 2}', False),
        ('{"latitude": 1}],"x":[1', False),
        ('{"latitude": 1}],"doc":[{"latitude": 1}', False),
        ('{"latitude": 1, "parts": [{"a": 1}], "x": [2]}', True),
        ("{'latitude': 1}", False),
        ("[1]", False),
        ("null", False),
        ("", False),
    ],
)
def test_one_validity_rule(spark, payload, valid):
    rows = landed(spark, [payload])
    for sections in ((), ("daily",), W.BOTH):
        assert W.parsed_payloads(rows, sections).first()["valid"] == valid
    assert W.document_parse(rows).count() == int(valid)
    assert W.weather_rejects(rows).count() == int(not valid)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_absent_sections_have_no_length(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        row = W.document_parse(landed(spark, ['{"latitude": 1, "daily": {"rain_sum": [1]}}'])).first()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert (row["n_daily"], row["n_hourly"]) == (0, 0)


def test_numbers_written_with_decimals(spark):
    hourly_part = '"hourly": {"time": ["2024-01-01T00:00", "2024-01-01T01:00"], "step": 900, "relative_humidity_2m": [81.0, 81.5]}'
    rows = landed(spark, ['{"utc_offset_seconds": -18000.0, "elevation": "12", ' + hourly_part + "}"])
    got = W.weather_hourly_fact(rows).orderBy("datetime").collect()
    assert [r["relative_humidity_2m"] for r in got] == [81, None]
    assert got[0]["utc_offset_seconds"] == -18000 and got[0]["elevation"] == 12.0


def test_a_refetch_replaces_the_landed_response(spark, scratch_dir):
    def fetched(payload, status, day):
        rows = [("a", "weather_archive", "2024", "u", payload, status, 1, None, T0 + dt.timedelta(days=day))]
        return spark.createDataFrame(rows, tables.WEATHER_PAYLOADS)

    for payload, status, day, expected in (("old", 200, 0, "old"), ("new", 200, 2, "new"), ("late", 200, 1, "new"), (None, 500, 3, "new"), ("new", 200, 2, "new")):
        rows = bronze.land(spark, fetched(payload, status, day), f"{scratch_dir}/bronze", tables.WEATHER_PAYLOADS).collect()
        assert [r["payload"] for r in rows] == [expected]


def test_an_overwrite_that_breaks_off_loses_nothing(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/table"
    storage.replace(spark, spark.range(5), path)

    def broken(df, target, *_):
        df.limit(0).write.mode("overwrite").parquet(target)
        raise OSError("disk lost")

    with monkeypatch.context() as patched:
        patched.setattr(storage, "write_table", broken)
        with pytest.raises(OSError):
            storage.replace(spark, spark.read.parquet(path).union(spark.range(5, 8)), path)
    assert spark.read.parquet(path).count() == 0
    storage.recover(spark, path)
    assert sorted(r[0] for r in spark.read.parquet(path).collect()) == list(range(8))
    storage.replace(spark, spark.range(2), path)
    storage.recover(spark, path)
    assert spark.read.parquet(path).count() == 2


def test_failures_without_a_status(spark):
    def cut_off(url, timeout):
        raise http.client.IncompleteRead(b"x")

    requests = spark.createDataFrame([(str(i), "weather_archive", "2024", f"u{i}") for i in range(40)], "request_id string, dataset string, chunk string, url string")
    staged = fetch.fetch(requests, cut_off, backoff=0.0, partitions=1)
    assert staged.where("status is null and attempts = 3").count() == 40
    with pytest.raises(pipelines.RefreshStopped, match="40 unresolved") as stopped:
        pipelines.check_fetches(staged, None, "weather")
    assert stopped.value.failures.count() == 40
