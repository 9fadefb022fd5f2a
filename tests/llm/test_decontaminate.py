"""Benchmark contamination against a look-up of every window."""

from __future__ import annotations

import pytest

from ledgerlens.llm import decontaminate
from ledgerlens.llm.queries import benchmark_contamination
from tests.llm import brute


def test_matches_all_windows(spark, tiny_dir, texts):
    items = [(str(r["item_id"]), r["text"]) for r in spark.read.parquet(f"{tiny_dir}/benchmark.parquet").collect()]
    got = {r["doc_id"]: tuple(r)[1:] for r in benchmark_contamination(spark, tiny_dir).collect()}
    want = {}
    for k, text in texts.items():
        words, hit, found = brute.contamination(text, items)
        want[k] = (words, hit, len(found), brute.sha256(",".join(found)), hit > 0 and 20 * hit >= words)
    assert got == want
    assert any(w[1] for w in want.values())


@pytest.mark.parametrize("block_bytes", [40, decontaminate.BLOCK_BYTES])
def test_short_repeated_and_shared_items(spark, odd_docs, monkeypatch, block_bytes):
    """Items made up for the test: short, wordless, NULL, repeated, and overlapping ones."""
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    run = " ".join(f"w{i}" for i in range(100, 130))
    items = [(1, "One"), (2, "a B, c"), (3, None), (4, "..."), (5, run), (5, run), (6, run[:60]), (7, "x y"),
             (8, " ".join(f"w{i}" for i in range(120, 150))), (9, "word " * 20), (10, "x y z x y z x y z x y z x y z")]
    bench = spark.createDataFrame(items, "item_id int, text string")
    marked = decontaminate.mark_contamination(odd_docs, bench).collect()
    for row in marked:
        words, hit, found = brute.contamination(row["text"], [(str(i), t) for i, t in items])
        c = row["contamination"]
        assert (c["n_words"], c["n_hit"], c["items"]) == (words, hit, found)
        assert sum(c["hits"][1::2]) - sum(c["hits"][::2]) == hit
        assert c["contaminated"] == (hit > 0 and 20 * hit >= words)


def test_empty_tables(spark, odd_docs):
    none = spark.createDataFrame([], "item_id int, text string")
    assert not any(r["contamination"]["contaminated"] for r in decontaminate.mark_contamination(odd_docs, none).collect())
    assert decontaminate.mark_contamination(odd_docs.limit(0), none).count() == 0
