"""Readers for the landed input tables, each under an explicit schema.

A folder holds one Parquet table per name (`<root>/<name>.parquet`). Reading
with a declared schema skips inference and lets Catalyst prune columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WEATHER_SITES = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("added_at", T.TimestampNTZType()),
    ]
)

WEATHER_PAYLOADS = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("chunk", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

SDMX_PAYLOADS = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("chunk", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("body", T.BinaryType()),
        T.StructField("content_encoding", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

DATASET_SPECS = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("base_url", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField(
            "filters", T.MapType(T.StringType(), T.ArrayType(T.StringType()))
        ),
        T.StructField("raw_path", T.StringType()),
        T.StructField("silver_path", T.StringType()),
        T.StructField("gold_path", T.StringType()),
    ]
)

SCHEMAS = {
    "weather_sites": WEATHER_SITES,
    "weather_payloads": WEATHER_PAYLOADS,
    "sdmx_payloads": SDMX_PAYLOADS,
    "dataset_specs": DATASET_SPECS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` under `root` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def weather_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_payloads")


def sdmx_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sdmx_payloads")


def weather_sites(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_sites")


def dataset_specs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dataset_specs")


#: Session setting with the number of tasks that parse landed responses.
PARSE_TASKS = "spark.obslake.parseTasks"


def spread(df: DataFrame, key: str = "request_id") -> DataFrame:
    """Deal rows by `key` to as many tasks as the session's `spark.obslake.parseTasks` says.

    Without that setting rows are parsed where they are scanned, which suits tables of many splits. Set it for tables
    that are stored as a few large row groups, whose documents a few tasks would otherwise parse alone.
    """
    tasks = df.sparkSession.conf.get(PARSE_TASKS, None)
    return df.repartition(int(tasks), key) if tasks else df
