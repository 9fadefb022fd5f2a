"""Packed pieces: exact ids, gapless sequences and how full they are."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from math import ceil

import numpy as np
from tokenizers import Tokenizer

from ledgerlens.llm.packing import WordEncoder, pack_documents, sum_of_squares_fit
from ledgerlens.llm.queries import default_tokenizer


def check(rows, texts: list, capacity: int) -> int:
    """Compare with the tokenizer's own ids; return the number of sequences."""
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces = []
    for key, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for n, at in enumerate(range(0, len(ids), capacity)):
            part = np.array(ids[at:at + capacity], "<u4").tobytes()
            pieces.append((key, n, at, len(part) // 4, zlib.crc32(part)))
    order = lambda x: tuple((v is not None, v or 0) for v in x)
    assert sorted((tuple(r)[:5] for r in rows), key=order) == sorted(pieces, key=order)
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for some in places.values():
        at = 0
        for offset, length in sorted(some):
            assert offset == at
            at += length
        assert at <= capacity
    return len(places)


def test_sample_is_packed_tightly(spark, tiny_dir, texts):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    rows = pack_documents(docs.coalesce(1), default_tokenizer()).collect()
    assert check(rows, list(texts.items()), 4096) <= ceil(sum(r["length"] for r in rows) / 4096) + 1


def test_odd_rows(odd_docs):
    rows = pack_documents(odd_docs, default_tokenizer(), capacity=100).collect()
    check(rows, [(r["doc_id"], r["text"]) for r in odd_docs.collect()], 100)
    assert pack_documents(odd_docs.limit(0), default_tokenizer()).count() == 0


def test_placement_minimises_the_sum_of_squares():
    """Replay each placement on made-up lengths and compare with every other choice."""
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 21, 200)
    sequence, offset = sum_of_squares_fit(lengths, 20)
    gaps: dict = {}
    for i in np.argsort(-lengths, kind="stable"):
        n, s = lengths[i], sequence[i]

        def squares(target):
            after = {**gaps, target: gaps[target] - n}
            return sum(c * c for c in np.unique([g for g in after.values() if g], return_counts=True)[1])

        open_ones = [k for k, g in gaps.items() if g >= n]
        if s in gaps:
            assert gaps[s] == 20 - offset[i]
            assert squares(s) == min(map(squares, open_ones))
        else:
            assert not open_ones
            gaps[s] = 20
        gaps[s] -= n


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr("ledgerlens.llm.packing.KNOWN_WORDS", 3)
    encoder, tokenizer = WordEncoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    for text in ["Rain, rain. go away", "Rain again, it's RAIN.", "don't <|endoftext|>x  '", "3,4. \u03a3, e\u0301.",
                 "B\u0130TT\u0130. \u0130, \u0130I. i\u0307."] * 2:
        want = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert encoder.encode([text]) == [want]
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"
