"""From raw documents to packed training sequences.

Quality rules and language identification drop what they reject, one document of each near-duplicate group stays,
documents that hold a benchmark item go, and the rest is packed. Every stage's result is written to the shared folder
that `spark.checkpoint.dir` names and read again by the next one, so a lost executor costs no finished stage. All stages
but the last keep the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obslake.llm import decontamination, languages, nearduplicates, packing, quality
from obslake.llm.staging import small_batches, staged
from obslake.sources.tables import table_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rule and the rules learned from `labels`."""
    small_batches(spark)
    return quality.keep_good(docs, quality.fit(docs, spark.read.parquet(table_path(sf_dir, "labels"))))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that lie near one of the learned languages."""
    small_batches(spark)
    return languages.accepted(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    small_batches(spark)
    return nearduplicates.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    small_batches(spark)
    items = decontamination.question_and_answer(spark.read.parquet(table_path(sf_dir, "benchmark")))
    return decontamination.without_leaks(docs, items)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' tokens in training sequences."""
    small_batches(spark)
    return packing.packed_documents(docs)


STAGES = [
    ("quality rules", good_quality),
    ("language identification", known_language),
    ("near-duplicates", without_copies),
    ("benchmark decontamination", without_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
