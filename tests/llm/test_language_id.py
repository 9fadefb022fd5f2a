"""Held-out accuracy and odd rows of language identification."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.llm import language_id
from ledgerlens.llm.queries import document_language


def test_held_out_accuracy(spark, small_dir):
    found = document_language(spark, small_dir).join(spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id")
    share = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert share > 0.97
    assert found.where("score < 0 or score > 1").count() == 0


def test_odd_rows(spark, odd_docs):
    """Labels made up for the test: one language only, or none at all."""
    model = language_id.fit(odd_docs.where("doc_id < 9"))
    for row in odd_docs.withColumn("f", language_id.language(model, "text", spark)).collect():
        letters = any(c.isalpha() for c in row["text"] or "")
        assert row["f"]["lang"] == ("x" if letters else "und")
        assert row["f"]["score"] == (1.0 if letters else 0.0)
    nothing = language_id.fit(odd_docs.limit(0))
    assert {r[0] for r in odd_docs.select(language_id.language(nothing, "text", spark)["lang"]).collect()} == {"und"}


def test_copies_leave_room_for_other_texts(spark):
    """Texts made up for the test: one language is mostly copies of a single page."""
    rows = [("the same page again", "a")] * 20_000 + [(f"other text {i}", "a") for i in range(100)]
    rows += [(f"ein Text {i}", "b") for i in range(2000)]
    labelled = spark.createDataFrame(rows, "text string, label string")
    drawn = [tuple(r) for r in language_id._sampled(labelled, "label", "text", 100).collect()]
    assert len(set(drawn)) == len(drawn)
    sizes = {name: sum(label == name for _, label in drawn) for name in "ab"}
    assert 80 <= sizes["a"] <= 101 and 50 <= sizes["b"] <= 200
