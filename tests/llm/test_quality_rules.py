"""Text statistics against plain counting, and the learned decision list."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.llm.quality_rules import judge_quality, learn_rules, sample_labelled, text_statistics
from ledgerlens.llm.queries import document_quality
from tests.llm import brute


def test_statistics_match_plain_counts(spark, tiny_dir, texts, odd_docs):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    for table in (docs.select("doc_id", "text"), odd_docs):
        for row in text_statistics(table).collect():
            want = brute.statistics(row["text"])
            assert {k: row[k] for k in want} == want


def test_rules_find_most_rejected_documents(spark, small_dir):
    judged = document_quality(spark, small_dir).join(spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id")
    kept = judged.where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    share = dict(map(tuple, kept))
    assert share[1] > 0.95 and share.get(0, 0) < 0.4


def test_toxic_documents_are_found(spark, small_dir):
    """In English, the one language with enough toxic examples in a sample of this size."""
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").withColumnRenamed("toxic", "label")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("lang = 'en'").select("doc_id")
    judged = document_quality(spark, small_dir).join(labels, "doc_id").join(docs, "doc_id")
    share = dict(map(tuple, judged.groupBy("label").agg(F.avg(F.col("toxic").cast("int"))).collect()))
    assert share[1] > 0.9 and share[0] < 0.02


def test_sample_is_bounded_and_spread(spark):
    """Made-up labels for more documents than are wanted, some without text or label."""
    texts = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("t"), "id").alias("text"))
    labels = spark.range(10_000, 30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, 1).alias("toxic"))
    some = [int(r["text"][1:]) for r in sample_labelled(texts, labels, 1000).collect()]
    assert 350 < len(some) < 650 and all(i >= 10_000 and i % 2 == 0 for i in some)
    assert sample_labelled(texts, labels, 10_000).count() == 5000


def test_rules_follow_made_up_labels(spark):
    """Labels made up so that only symbols matter."""
    rows = [(i, 100, 500, i % 50, 0, 10, 0, 0, 3, int(i % 50 <= 20)) for i in range(3000)]
    names = "n_words word_chars n_symbols n_dup_lines n_lines n_repeat_words n_exclamations n_capitals good".split()
    table = spark.createDataFrame(rows, "id int, " + ", ".join(f"{n} int" for n in names))
    rules = learn_rules(table)
    assert [[c.ratio for c in rule] for rule in rules][0] == ["symbols_per_word"]
    assert rules[0][0].above


def test_no_labels_keep_what_passes_the_base(spark, odd_docs):
    judged, rules = judge_quality(odd_docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert rules == []
    assert all(r["kept"] != r["base_failed"] for r in judged.collect())
    assert judged.count() == odd_docs.count()
