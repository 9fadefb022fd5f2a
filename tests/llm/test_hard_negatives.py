"""Mined negatives against scores of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import hard_negatives
from ledgerlens.llm.hard_negatives import bit_planes, mine_hard_negatives, scores, subset_sums, whole_components


def all_pairs(rows: dict, anchors: list, positives: int = 5, negatives: int = 3) -> set[tuple]:
    """``rows`` maps ids to (label, vector)."""
    out = set()
    for a in anchors:
        score = {i: sum(x * y for x, y in zip(v, rows[a][1])) for i, (_, v) in rows.items()}
        order = sorted(rows, key=lambda i: (-score[i], i))
        same = [i for i in order if rows[i][0] == rows[a][0] and i != a][:positives]
        for p in same:
            near = [i for i in order if rows[i][0] != rows[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, k, i, score[p], score[i]) for k, i in enumerate(near[:negatives], 1)}
    return out


def test_scores_are_inner_products():
    rng = np.random.default_rng(5)
    for dims, largest in ((1, 1), (13, 300), (64, 256), (8, 1 << 19)):
        rows, anchors = rng.integers(-largest, largest, (600, dims)), rng.integers(-largest, largest, (7, dims))
        assert np.array_equal(scores(bit_planes(rows), subset_sums(anchors)), rows @ anchors.T)


@pytest.mark.parametrize("blocks", [(4096, 1024), (37, 5)])
def test_sample_agrees_with_all_pairs(spark, tiny_dir, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHORS", blocks[1])
    rows = spark.read.parquet(f"{tiny_dir}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), F.col("label") % 3, whole_components(F.col("embedding"))).toDF("id", "label", "vector")
    found = mine_hard_negatives(rows, F.col("id") % 20 == 0)
    known = {r["id"]: (r["label"], r["vector"]) for r in rows.collect()}
    assert {tuple(r) for r in found.collect()} == all_pairs(known, [i for i in known if i % 20 == 0])


def test_odd_rows(spark):
    """Made-up vectors: ties, repeated ids, short and empty vectors, missing parts and clashing names."""
    rows = [(i, i % 2, [10, i % 4, -3]) for i in range(20)] + [(3, 5, [1]), (20, 1, [10, 2]), (21, 0, []), (None, 1, [1, 1, 1]),
            (30, None, [10, 1, 1]), (31, 1, None), (32, 1, [None, 1, 1]), (33, 7, [-10, 0, 0])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "id long, label int, vector array<long>, rank int, ids string")
    known = {i: (label, (v + [0, 0, 0])[:3]) for i, label, v in reversed(rows)
             if i is not None and label is not None and v is not None and None not in v}
    found = mine_hard_negatives(table, F.col("id") < 5)
    assert {tuple(r) for r in found.collect()} == all_pairs(known, range(5))
    assert mine_hard_negatives(table, F.col("id") < 0).count() == 0
    assert mine_hard_negatives(table.limit(0), F.col("id") < 5).count() == 0


def test_components_become_whole_numbers(spark):
    rows = spark.createDataFrame([([0.5, -0.001],), ([float("nan")],), ([float("-inf"), 1.0],), ([None],), (None,), ([],)],
                                 "v array<float>")
    assert [r[0] for r in rows.select(whole_components(F.col("v"))).collect()] == [[128, -1], None, None, None, None, []]
