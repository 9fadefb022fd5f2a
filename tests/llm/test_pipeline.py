"""The corpus pipeline keeps clean documents and drops what each stage is for."""

from __future__ import annotations

import corpus_pipeline


def test_stages_in_order(spark, tiny_dir, texts):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    first = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tiny_dir).checkpoint()
        assert docs.columns == first.columns
        assert docs.count() > 100
    placed = corpus_pipeline.run(spark, tiny_dir)
    assert {r[0] for r in placed.select("doc_id").collect()} == {r[0] for r in docs.select("doc_id").collect()}


def test_odd_rows_and_empty_tables(spark, tiny_dir, odd_docs):
    docs = odd_docs.selectExpr("doc_id", "text", "lang", "'s' as source", "0L as n_chars")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            table = stage(spark, table, tiny_dir).checkpoint()
