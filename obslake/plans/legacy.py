"""Importing responses that were saved as Python mappings instead of JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions.pyliteral import python_to_json
from obslake.operators.gate import keep_where
from obslake.plans import weather as W
from obslake.sources import bronze, storage, tables


def converted(payloads: DataFrame) -> DataFrame:
    """The responses of `payloads` that hold a Python mapping, one per request, with the same content as JSON.

    Only text that is no valid document reaches the converter.
    """
    invalid = keep_where(W.parsed_payloads(payloads, ()), ~F.col("valid")).select("request_id", "fetched_at").distinct()
    rows = payloads.where(F.col("status") == 200).join(invalid, ["request_id", "fetched_at"], "left_semi").dropDuplicates(["request_id"])
    return keep_where(rows.withColumn("payload", python_to_json("payload")), F.col("payload").isNotNull()).select(*payloads.columns)


def legacy_import(spark: SparkSession, payloads: DataFrame, bronze_path: str) -> DataFrame:
    """Land the converted responses at `bronze_path` and return them parsed, with their text.

    `payloads` stays as it is. What cannot be read is left out, and importing the result again adds nothing.
    """
    with storage.scratch(spark, f"{bronze_path.rstrip('/')}.import") as folder:
        documents = storage.kept(converted(payloads), f"{folder}/converted", **storage.DOCUMENTS)
        landed = bronze.land(spark, documents, bronze_path, tables.WEATHER_PAYLOADS)
        imported = landed.join(documents.select("request_id"), "request_id", "left_semi").select(*landed.columns)
        return storage.kept(W.document_parse(imported, ("payload",)), f"{bronze_path.rstrip('/')}.imported/{folder.rsplit('/', 1)[-1]}")
