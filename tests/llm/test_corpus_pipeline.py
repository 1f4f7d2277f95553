"""The corpus pipeline on small made-up tables: each stage's decision shows in what is packed."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import ODD_TEXTS, prose


def build(spark, folder, documents, texts, items):
    docs = documents(texts)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    labels.write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_take_effect(spark, documents, tmp_path):
    item = prose(900, 30)
    good = [prose(i, 120) for i in range(40)]
    texts = [*good, good[0], f"{prose(70, 60)} {item} {prose(71, 60)}", "too short", *ODD_TEXTS]
    folder = build(spark, str(tmp_path), documents, texts, [(1, item)])
    rows = corpus_pipeline.run(spark, folder).collect()
    packed = {r.doc_id for r in rows}
    copy, leak, short = 40, 41, 42
    assert set(range(40)) <= packed and not packed & {copy, leak, short}
    assert [name for name, _ in corpus_pipeline.STAGES][2] == "near-duplicates"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns


def test_empty_tables(spark, documents, tmp_path):
    folder = build(spark, str(tmp_path), documents, [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
