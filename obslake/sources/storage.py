"""Storage roots and table sinks.

Specifications name storage paths that may be relative; they resolve under
a lake root. Jobs take the root as an argument; when none is given, a fresh
folder under the session's `spark.checkpoint.dir` is used, which on a
cluster must be a shared location.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Writer options for tables of whole documents. Spark decodes up to 4096 rows of a row group at once, which suits rows of
#: numbers; as many documents with a year of readings each take more memory than an executor has. Text takes half the room with zstd.
DOCUMENTS = {"parquet.block.row.count.limit": 32, "compression": "zstd"}


#: Partition columns with so many values that a table's files, not its bytes, take the time to write.
MANY_VALUES = frozenset({"location_id", "place_id"})


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Only a local session without one gets a private temporary folder; a
    cluster session must name a shared folder in `spark.checkpoint.dir`.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running obslake jobs")
        return configured.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running obslake jobs")
    local = tempfile.mkdtemp(prefix="obslake-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_lake_root(spark: SparkSession) -> str:
    """A new, empty folder for one run's tables."""
    return f"{checkpoint_root(spark)}/obslake-lake-{uuid.uuid4().hex[:12]}"


def resolve(root: str, path: str) -> str:
    """`path` as given when absolute or carrying a scheme, else under `root`."""
    if "://" in path or path.startswith("/"):
        return path.rstrip("/")
    return f"{root.rstrip('/')}/{path.strip('/')}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (Hadoop file system of the session)."""
    try:
        jvm = spark.sparkContext._jvm
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        try:
            spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).limit(1).count()
            return True
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return False
            raise
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(hadoop_conf).exists(hpath)


def read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at `path` with the columns of `schema` in order; an empty partitioned table has no file to tell them."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _gathered(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Rows brought together by partition, so that each task writes few folders.

    Adaptive execution then splits large partitions and lets one task write small ones. Where partitions are many and small,
    that task would write all of the table's files one after the other, so they are dealt to a fixed number of tasks.
    """
    if MANY_VALUES.isdisjoint(partition_by):
        return df.hint("rebalance", *partition_by)
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_by)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the table at `path`.

    Copies of earlier merges that broke off are of no more use then: `recover` would bring their older rows back.
    """
    writer = (_gathered(df, partition_by) if partition_by else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    for copy in _pending(df.sparkSession, path):
        _settle(df.sparkSession, copy)


def write_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...], **options: int | str) -> None:
    """Replace only the partitions present in `df`."""
    (
        _gathered(df, partition_by)
        .write.options(**options)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created (its staging copy)."""
    try:
        jvm = spark.sparkContext._jvm
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        return
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(hadoop_conf).delete(hpath, True)


@contextmanager
def scratch(spark: SparkSession, parent: str) -> Iterator[str]:
    """A new folder under `parent` that is deleted afterwards."""
    folder = f"{parent.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    try:
        yield folder
    finally:
        _delete_own(spark, folder)


def kept(df: DataFrame, path: str, **options: int | str) -> DataFrame:
    """Write rows that several steps read, and read them from there."""
    df.write.options(**options).parquet(path)
    return read(df.sparkSession, path, df.schema)


def append_new(spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append the rows whose keys (nulls equal) are not stored yet."""
    if exists(spark, path):
        stored = read(spark, path, rows.schema).select(*[F.col(k).alias(f"_{k}") for k in keys])
        rows = rows.join(stored, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_anti")
        if rows.isEmpty():
            return
    rows.write.mode("append").parquet(path)


def _pending(spark: SparkSession, path: str) -> list[str]:
    """Complete copies beside the table at `path` whose overwrite did not finish."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.pending-*")
    copies = [str(f.getPath()) for f in found.getFileSystem(conf).globStatus(found) or []]
    return [c for c in sorted(copies) if exists(spark, f"{c}/_SUCCESS") and not exists(spark, f"{c}/_applied")]


def recover(spark: SparkSession, path: str, partition_by: tuple[str, ...] = (), **options: int | str) -> None:
    """Finish overwrites of the table at `path` that broke off; call this before reading it for a merge."""
    for copy in _pending(spark, path):
        _apply(spark, copy, path, partition_by, **options)


def _apply(spark: SparkSession, copy: str, path: str, partition_by: tuple[str, ...], **options: int | str) -> None:
    rows = spark.read.parquet(copy)
    if partition_by:
        write_partitions(rows, path, partition_by, **options)
        _settle(spark, copy)
    else:
        write_table(rows, path)


def _settle(spark: SparkSession, copy: str) -> None:
    """Note that a copy is not to be applied (again)."""
    spark.range(0).write.mode("overwrite").parquet(f"{copy}/_applied")


def replace(spark: SparkSession, df: DataFrame, path: str, partition_by: tuple[str, ...] = (), **options: int | str) -> None:
    """Overwrite the table at `path`, or only the partitions present in `df`, with rows that may come from it.

    The rows are first written whole to a folder beside the table, and the table from there. The folder is deleted
    after success only: when the overwrite breaks off, `recover` repeats it from the copy, so no stored row is lost.
    """
    copy = f"{path.rstrip('/')}.pending-{uuid.uuid4().hex[:16]}"
    df.write.options(**options).parquet(copy)
    _apply(spark, copy, path, partition_by, **options)
    _delete_own(spark, copy)
