"""The reusable operators on small made-up frames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.functions.keys import date_id, datetime_id, location_id
from obslake.functions.timeparse import strict_date, strict_local_hour
from obslake.operators.gate import keep_where
from obslake.operators.latest import keep_first, latest_fetch_order
from obslake.operators.unnest import explode_section


def test_keep_where_keeps_true_rows_only(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id int, ok boolean")
    assert [r.id for r in keep_where(df, F.col("ok")).collect()] == [1]


def test_keep_first_breaks_ties_by_request_id_and_groups_nulls(spark):
    ts = dt.datetime(2026, 1, 1)
    df = spark.createDataFrame(
        [(None, "a", ts, 1), (None, "b", ts, 2), (None, "c", dt.datetime(2025, 1, 1), 3), ("k", "a", ts, 4)],
        "key string, request_id string, fetched_at timestamp_ntz, v int",
    )
    got = {r.key: r.v for r in keep_first(df, ["key"], latest_fetch_order()).collect()}
    assert got == {None: 2, "k": 4}


def test_strict_time_formats(spark):
    texts = ["2024-02-29", "2023-02-29", "2024-2-1", "2024/02/01", "", None, "2024-03-31T02:00", "2024-03-31T24:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(strict_date(F.col("t")).alias("d"), strict_local_hour(F.col("t")).alias("h")).collect()
    assert [r.d for r in rows] == [dt.date(2024, 2, 29)] + [None] * 7
    assert [r.h for r in rows] == [None] * 6 + [dt.datetime(2024, 3, 31, 2, 0), None]


def test_keys_are_stable_and_null_aware(spark):
    df = spark.createDataFrame(
        [(1.0, None, "GMT", None, 0, 0.0), (None, 1.0, "GMT", None, 0, 0.0), (1.0, None, "GMT", None, 0, -0.0 + 0.0)],
        "latitude double, longitude double, timezone string, timezone_abbreviation string, utc_offset_seconds bigint, elevation double",
    )
    ids = [r[0] for r in df.select(location_id()).collect()]
    assert ids[0] != ids[1] and ids[0] == ids[2]
    one = spark.createDataFrame([(dt.datetime(2024, 7, 9, 5, 0),)], "t timestamp_ntz")
    assert one.select(date_id(F.to_date("t")), datetime_id(F.col("t"))).first() == (20240709, 2024070905)


def test_explode_section_classifies_every_position(spark):
    section = T.MapType(T.StringType(), T.ArrayType(T.StringType()))
    docs = spark.createDataFrame(
        [("r", {"time": ["2024-01-02", "bad", "2024-01-02", "2024-01-01"], "x": ["1", None, "3", "4", "5"], "y": ["7"]})],
        T.StructType([T.StructField("request_id", T.StringType()), T.StructField("daily", section)]),
    )
    rows = explode_section(docs, "daily", [("x", T.DoubleType())], strict_date, ["request_id"], "date").collect()
    got = [(r.position, r.reason, r.time_text, r.date, r.x) for r in sorted(rows, key=lambda r: r.position)]
    assert got == [
        (0, None, "2024-01-02", dt.date(2024, 1, 2), 1.0),
        (1, "bad_time", "bad", None, None),
        (2, "repeated_time", "2024-01-02", dt.date(2024, 1, 2), 3.0),
        (3, None, "2024-01-01", dt.date(2024, 1, 1), 4.0),
        (4, "no_time", None, None, 5.0),
    ]
