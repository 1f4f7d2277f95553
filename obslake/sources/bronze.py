"""Landing fetched responses in the bronze layer.

Bronze is partitioned by dataset and chunk and holds one response per request. New requests are appended. A later fetch of a
landed request takes the place of the older response, for which only the partitions it lies in are written again, from a
complete copy. A failed fetch never lands. Landing the same input again changes nothing, and a landing stopped midway is
completed by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.sources import storage

PARTITIONS = ("dataset", "chunk")


def read(spark: SparkSession, bronze_path: str, schema: T.StructType) -> DataFrame:
    """The landed responses."""
    return storage.read(spark, bronze_path, schema)


def land(spark: SparkSession, staged: DataFrame, bronze_path: str, schema: T.StructType) -> DataFrame:
    """Land the successful rows of `staged` (columns as `schema`) at `bronze_path` and return all landed responses.

    Of several responses to a request the latest stays. Only keys are compared; the text of a response moves when it is written.
    The keys are stored first: joins with them are then planned by their size, not by that of the texts they come from.
    """
    keys = ["request_id", "fetched_at"]
    good = staged.where(F.col("status") == 200).select(*schema.names)
    fetches = good.groupBy(*keys).agg(F.count("*").alias("copies"))
    latest = fetches.groupBy("request_id").agg(F.max(F.struct("fetched_at", "copies")).alias("last")).select("request_id", "last.*")
    storage.recover(spark, bronze_path, PARTITIONS, **storage.DOCUMENTS)
    with storage.scratch(spark, f"{bronze_path.rstrip('/')}.landing") as folder:
        if not storage.exists(spark, bronze_path):
            _append(_one_each(good, storage.kept(latest, f"{folder}/latest")), bronze_path)
            return read(spark, bronze_path, schema)
        landed = read(spark, bronze_path, schema)
        held = landed.select("request_id", F.col("fetched_at").alias("held"))
        latest = latest.join(held, "request_id", "left").where(F.col("held").isNull() | (F.col("fetched_at") > F.col("held")))
        latest = storage.kept(latest, f"{folder}/latest")
        again = latest.where(F.col("held").isNotNull()).select(*keys, "copies")
        if not again.isEmpty():
            touched = landed.join(again, "request_id", "left_semi").select(*PARTITIONS).distinct()
            others = landed.join(touched, list(PARTITIONS), "left_semi").join(again, "request_id", "left_anti").select(*schema.names)
            rows = others.unionByName(_one_each(good, again))
            storage.replace(spark, rows, bronze_path, PARTITIONS, **storage.DOCUMENTS)
        new = latest.where(F.col("held").isNull()).select(*keys, "copies")
        if not new.isEmpty():
            _append(_one_each(good, new), bronze_path)
    return read(spark, bronze_path, schema)


def _append(rows: DataFrame, bronze_path: str) -> None:
    writer = rows.hint("rebalance", *PARTITIONS).write.options(**storage.DOCUMENTS)
    writer.mode("append").partitionBy(*PARTITIONS).parquet(bronze_path)


def _one_each(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The `wanted` fetches (`request_id`, `fetched_at`, `copies`) among `rows`, one row each.

    Rows that share a request and fetch time are copies of one response; only those that have copies are compared.
    """
    keys = ["request_id", "fetched_at"]
    single = rows.join(wanted.where(F.col("copies") == 1), keys, "left_semi")
    return single.unionByName(rows.join(wanted.where(F.col("copies") > 1), keys, "left_semi").dropDuplicates(["request_id"]))
