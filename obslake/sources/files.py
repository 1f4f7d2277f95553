"""Landed responses stored as plain files, read into the landed-table shape.

A folder of weather responses (one JSON document per file) or statistics
responses (one XML document per file, plain or gzip) becomes a DataFrame
with the columns of `weather_payloads` or `sdmx_payloads`, so every job runs
on files as on the landed tables. Each file is one response: its path
stands for the request id and its modification time for the fetch time.
Folders laid out as `dataset=<name>/chunk=<value>/` supply those columns by
partition discovery; otherwise they come from the arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.sources.tables import SDMX_PAYLOADS, WEATHER_PAYLOADS


def _keys(df: DataFrame, dataset: str | None, chunk: str | None) -> list:
    cols = set(df.columns)
    ds = F.col("dataset") if "dataset" in cols and dataset is None else F.lit(dataset)
    ch = F.col("chunk") if "chunk" in cols and chunk is None else F.lit(chunk)
    return [ds.cast("string").alias("dataset"), ch.cast("string").alias("chunk")]


def weather_files(
    spark: SparkSession, path: str, dataset: str | None = None, chunk: str | None = None
) -> DataFrame:
    """Weather response files (one document per file, read whole)."""
    raw = spark.read.text(path, wholetext=True).select("*", "_metadata")
    out = raw.select(
        F.col("_metadata.file_path").alias("request_id"),
        *_keys(raw, dataset, chunk),
        F.col("_metadata.file_path").alias("url"),
        F.col("value").alias("payload"),
        F.lit(200).alias("status"),
        F.lit(1).alias("attempts"),
        F.lit(None).cast("string").alias("error"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in WEATHER_PAYLOADS.fields])


def sdmx_files(spark: SparkSession, path: str, dataset: str | None = None, chunk: str | None = None) -> DataFrame:
    """Statistics response files as bytes (gzip bodies stay compressed)."""
    raw = spark.read.format("binaryFile").load(path)
    out = raw.select(
        F.col("path").alias("request_id"),
        *_keys(raw, dataset, chunk),
        F.col("path").alias("url"),
        F.col("content").alias("body"),
        F.lit(None).cast("string").alias("content_encoding"),
        F.lit(200).alias("status"),
        F.lit(1).alias("attempts"),
        F.lit(None).cast("string").alias("error"),
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SDMX_PAYLOADS.fields])
