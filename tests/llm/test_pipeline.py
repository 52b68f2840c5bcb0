"""The corpus pipeline over a small stored folder."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, tables_root):
    folder = str(tables_root / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    count = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert kept.columns == docs.columns, name
        left = kept.count()
        assert count / 2 < left <= count, name
        count, docs = left, kept
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.count() == count
