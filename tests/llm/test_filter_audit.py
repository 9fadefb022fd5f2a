"""The audit against filters that really run one after the other."""

from __future__ import annotations

import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.filter_audit import audit_orders, corpus_failures, paths

FILTERS = ["short", "repetitive", "loud", "symbols", "copy"]
MEASURES = {"good": "quality = 1", "toxic": "toxic = 1"}


def run_filters(rows: list[dict]) -> set[tuple]:
    """Every order applied to the documents themselves, one filter after the other."""
    for r in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", r["text"]) if w]
        r["fails"] = {
            "short": len(words) < 50, "repetitive": 100 * len(set(words)) < 65 * len(words),
            "loud": 100 * len(re.findall("[A-Z]", r["text"])) > 5 * len(r["text"]),
            "symbols": any(c in r["text"] for c in "#$%&*|"),
            "copy": any(o["text"] == r["text"] and o["doc_id"] < r["doc_id"] for o in rows)}
    out, total = [], {}
    for part in {r["part"] for r in rows}:
        own = [r for r in rows if r["part"] == part]
        for order in permutations(FILTERS):
            left = own
            for step, name in enumerate(order, 1):
                gone = [r for r in left if r["fails"][name]]
                left = [r for r in left if not r["fails"][name]]
                failing = sum(r["fails"][name] for r in own)
                only = sum(r["fails"][name] and sum(r["fails"].values()) == 1 for r in own)
                total[part, name] = total.get((part, name), 0) + len(gone)
                out.append((part, name, "".join(order), step, len(left), len(gone), failing - len(gone), only,
                            sum(r["good"] for r in gone), sum(r["toxic"] for r in gone)))
    return {(part, *rest, total[part, name]) for part, name, *rest in out}


def documents(docs, labels) -> list[dict]:
    marks = {r["doc_id"]: r for r in labels.collect()}
    has = lambda key, c: int(key in marks and marks[key][c] == 1)
    return [{"doc_id": r["doc_id"], "text": r["text"] or "", "part": r["source"] or "",
             "good": has(r["doc_id"], "quality"), "toxic": has(r["doc_id"], "toxic")} for r in docs.collect()]


def test_sample_agrees_with_running_the_filters(spark, tiny_dir):
    docs, labels = (spark.read.parquet(f"{tiny_dir}/{t}.parquet") for t in ("documents", "labels"))
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 3 > 0, F.lit("web")))
    found = audit_orders(corpus_failures(docs, labels, MEASURES), FILTERS, list(MEASURES))
    assert {tuple(r) for r in found.collect()} == run_filters(documents(docs, labels))


def test_odd_rows(spark, odd_docs):
    """NULL and empty texts are copies of each other, across parts, and labels may be missing or repeated."""
    docs = (odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).withColumn("source", F.col("lang"))
            .withColumn("same", F.lit(1)).withColumn("documents", F.lit("a clashing name")))
    labels = spark.createDataFrame([(0, None, 1), (0, 1, 0), (1, 1, None), (99, 1, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    found = audit_orders(corpus_failures(docs, labels, MEASURES), FILTERS, list(MEASURES)).collect()
    rows = documents(docs, labels.limit(0))
    for r in rows:
        r["good"], r["toxic"] = int(r["doc_id"] in (0, 1)), int(r["doc_id"] == 0)
    assert {tuple(r) for r in found} == run_filters(rows)
    assert audit_orders(corpus_failures(docs.limit(0), labels, MEASURES), FILTERS, list(MEASURES)).count() == 0


def test_counted_rows_and_missing_flags(spark):
    rows = spark.createDataFrame([("x", True, None, 3), ("x", True, True, 2), ("x", False, True, 4), (None, False, False, 1)],
                                 "part string, a boolean, b boolean, documents long")
    found = {(r["part"], r["filter_order"], r["step"]): (r["kept"], r["removed"], r["redundant"], r["unique_fails"], r["shapley"])
             for r in audit_orders(rows, ["a", "b"]).collect()}
    assert found["x", "ab", 1] == (4, 5, 0, 3, 8) and found["x", "ab", 2] == (0, 4, 2, 4, 10)
    assert found["x", "ba", 1] == (3, 6, 0, 4, 10) and found[None, "ba", 2] == (1, 0, 0, 0, 0)


@pytest.mark.parametrize("n", [1, 3, 5])
def test_paths_add_up_to_all_orders(n):
    reached, left = paths(n)
    orders = len(list(permutations(range(n))))
    assert reached[-1] == left[0] == orders
    for size in range(n + 1):  # every order passes one set of each size
        assert sum(int(reached[s] * left[s]) for s in range(1 << n) if s.bit_count() == size) == orders
