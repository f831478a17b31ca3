"""The corpus pipeline on stored documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    result = corpus_pipeline.run(spark, sf_small)
    assert set(docs.columns) - {"text"} < set(result.columns)
    kept, total = result.count(), docs.count()
    assert 0.4 * total < kept < total
    assert result.select("doc_id").distinct().count() == kept
