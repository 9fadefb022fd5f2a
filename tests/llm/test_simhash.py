"""Near-duplicate groups against an all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerlens.llm import simhash
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.queries import near_duplicate_groups
from tests.llm import brute


def test_groups_match_all_pairs(spark, tiny_dir, texts):
    prints = {k: brute.fingerprint(t) for k, t in texts.items()}
    low = brute.components(prints)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicate_groups(spark, tiny_dir).collect()}
    assert got == {k: (f"{prints[k]:016x}", low[k]) for k in texts}
    assert len(set(low.values())) < len(low)


def test_odd_rows(odd_docs):
    got = simhash.near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    want = {r["text"]: brute.fingerprint(r["text"]) for r in odd_docs.collect()}
    assert {r["fp"] % 2**64 for r in got} == set(want.values())
    kept = simhash.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({r["root"] for r in got})


def test_empty_table(odd_docs):
    assert simhash.keep_one_per_group(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [8, simhash.BLOCK_ROWS])
def test_crowded_buckets_lose_no_link(spark, monkeypatch, block):
    """Fingerprints made up around few centres, so that buckets exceed a block."""
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block)
    rng = random.Random(5)
    prints = set()
    for _ in range(4):
        centre = rng.getrandbits(64)
        for _ in range(60):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))))
    rows = [(int(np.uint64(p).astype(np.int64)),) for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "fp long"))
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    want = brute.components({p: v % 2**64 for p, v in ((r[0], r[0]) for r in rows)})
    assert {p: roots.get(p, p) for (p,) in rows} == want


@pytest.mark.parametrize("rows", [10, 10**6, 10**10])
def test_plan_keeps_the_pigeonhole_guarantee(rows):
    plan = simhash.search_plan(rows, np.full((64, 64), rows / 4) + np.eye(64) * rows / 4, 3)
    assert sum(t + 1 for _, t in plan) == 4
    bits = [b for group, _ in plan for b in group]
    assert len(bits) == len(set(bits))


def test_more_rows_make_wider_parts():
    def width(rows):
        both = np.full((64, 64), rows / 4) + np.eye(64) * rows / 4
        return min(len(group) for group, _ in simhash.search_plan(rows, both, 3))
    assert width(10**10) > width(10**5)


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id as a", "id + 1 as b")
    assert {r["root"] for r in connected_components(links).collect()} == {0}
