"""Files of one run in the shared folder that `spark.checkpoint.dir` names.

Intermediate tables are written there as Parquet, so a lost executor costs only its running tasks. Binary files are
written by tasks through pyarrow's file systems: first under a name of the attempt's own, then renamed, so a repeated
task leaves the same complete file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from obslake.sources.storage import checkpoint_root


#: Texts that go to a Python worker at a time. Spark's default of 10,000 suits numbers; that many whole texts, held by
#: the executor, the worker and pandas at once, can take most of a small executor's memory.
TEXTS_PER_BATCH = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size to `TEXTS_PER_BATCH`; a lower setting stays."""
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= TEXTS_PER_BATCH:
        spark.conf.set(_BATCH_SETTING, str(TEXTS_PER_BATCH))


def new_folder(spark: SparkSession, what: str) -> str:
    """URI of a folder that no other run uses."""
    root = checkpoint_root(spark)
    return f"{root if ':' in root else 'file://' + root}/{what}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, what: str, compression: str = "zstd") -> DataFrame:
    """Write the rows to a new folder and read them back."""
    path = new_folder(df.sparkSession, what)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _open(uri: str):
    from pyarrow import fs

    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"file:///{rest.lstrip('/')}" if scheme == "file" else uri)


def write_file(uri: str, parts: list[bytes]) -> None:
    """Write a file whole or not at all."""
    system, path = _open(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    own = f"{path}.{uuid.uuid4().hex[:8]}.tmp"
    with system.open_output_stream(own, compression=None) as out:
        for part in parts:
            out.write(part)
    system.move(own, path)


def read_file(uri: str) -> bytes:
    system, path = _open(uri)
    with system.open_input_file(path) as source:
        return source.read()
