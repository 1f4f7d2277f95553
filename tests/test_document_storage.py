"""Tables of whole documents are stored in small row groups, so that reading one takes little memory. The rows are made up."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from obslake.sources import storage


def test_few_documents_share_a_row_group(spark, scratch_dir):
    documents = spark.range(0, 200, 1, 1).select("id", F.create_map(F.lit("time"), F.array(F.lit("2020-01-01"))).alias("daily"))
    assert storage.kept(documents, f"{scratch_dir}/documents", **storage.DOCUMENTS).count() == 200
    groups = []
    for file in glob.glob(f"{scratch_dir}/documents/*.parquet".removeprefix("file:")):
        metadata = pq.ParquetFile(file).metadata
        groups += [metadata.row_group(i).num_rows for i in range(metadata.num_row_groups)]
    assert sum(groups) == 200 and max(groups) <= 32
