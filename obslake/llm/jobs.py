"""Jobs over a folder of tables (`<tables_dir>/<name>.parquet`); each returns one DataFrame.

Models are fitted on bounded samples of labelled rows, whose sizes are parameters of their modules; everything else
covers all rows and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obslake.llm import collocations, decontamination, idfiles, languages, licenses, nearduplicates, packing, personaldata, placement, quality, toxicity, warc
from obslake.llm.staging import small_batches
from obslake.sources.tables import table_path

#: Output shards that documents are dealt to.
SHARDS = tuple(f"shard-{n:04d}" for n in range(256))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and identifier tags of every document."""
    return licenses.license_scan(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it stands."""
    items = decontamination.question_and_answer(_table(spark, tables_dir, "benchmark"))
    return decontamination.leaks(_table(spark, tables_dir, "documents"), items)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, whole, with its output shard."""
    return placement.placed(_table(spark, tables_dir, "documents"), "doc_id", SHARDS)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document by its text alone."""
    return languages.identified(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of the learned quality rules."""
    documents = _table(spark, tables_dir, "documents")
    return quality.judged(documents, quality.fit(documents, _table(spark, tables_dir, "labels")))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives and list the records read back from them."""
    return warc.archived(_table(spark, tables_dir, "pages"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of every document to compressed id files and list what is read back from them."""
    return idfiles.stored(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document's tokens into training sequences; one row per piece."""
    return packing.packed_documents(_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, on sets of word pairs."""
    return nearduplicates.grouped(_table(spark, tables_dir, "documents"), words=2)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    documents = _table(spark, tables_dir, "documents")
    return toxicity.scored(documents, toxicity.fit(documents, _table(spark, tables_dir, "labels")))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and the place of every span."""
    documents = _table(spark, tables_dir, "documents")
    return personaldata.personal_data(documents, personaldata.fit(documents))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))
