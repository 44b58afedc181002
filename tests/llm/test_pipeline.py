"""The corpus pipeline, stage by stage, on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_hand_on_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == before
    assert packed.schema == corpus_pipeline.run(spark, sf0001).schema
