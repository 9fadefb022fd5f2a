"""Concatenated sequences: exact ids, no gaps, and nothing but the last ones short."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.queries import default_tokenizer
from ledgerlens.llm.stream_packing import ByteEncoder, concatenate_and_cut, tail_bounds

PATH = default_tokenizer("byte_bpe_50k.json")


def check(rows, texts: list, capacity: int) -> None:
    """Every document's pieces, put together, are the tokenizer's own ids, and sequences hold no gaps."""
    tokenizer = Tokenizer.from_file(PATH)
    own = defaultdict(list)
    for r in rows:
        own[r["doc_id"], r["doc_tokens"]].append(r)
    left = sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in texts)
    assert sum(r["length"] for r in rows) == left
    for key, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at, some = 0, own[key, len(ids)]
        while at < len(ids):
            piece = next(r for r in some if r["start"] == at
                         and r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes()))
            some.remove(piece)
            at += piece["length"]
        assert at == len(ids)
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    lengths = []
    for some in places.values():
        at = 0
        for offset, length in sorted(some):
            assert offset == at and length > 0
            at += length
        lengths.append(at)
    short = [n for n in lengths if n != capacity]
    assert sum(short) == left % capacity
    assert len(short) == (left % capacity).bit_count() and all(n.bit_count() == 1 for n in short)


@pytest.mark.parametrize("tasks, capacity", [(1, 2048), (7, 2048), (13, 100)])
def test_sample(spark, tiny_dir, texts, tasks, capacity):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").repartition(tasks)
    check(concatenate_and_cut(docs, PATH, capacity=capacity).collect(), list(texts.items()), capacity)


def test_odd_rows(odd_docs):
    rows = concatenate_and_cut(odd_docs.withColumnRenamed("n_words", "task"), PATH, capacity=256).collect()
    check(rows, [(r["doc_id"], r["text"]) for r in odd_docs.collect()], 256)
    assert concatenate_and_cut(odd_docs.limit(0), PATH).count() == 0


def test_encoder_gives_the_tokenizers_ids():
    encoder, tokenizer = ByteEncoder(PATH), Tokenizer.from_file(PATH)
    for text in ["", "It's 12  o'clock\n\n\tnow", "a<|endoftext|>b", " " * 5000 + "x", "   \x1c\x85é\U0001d4d0", "ab" * 40_000]:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_tail_is_cut_into_powers_of_two():
    assert tail_bounds(0) == [0] and tail_bounds(1) == [0, 1] and tail_bounds(1037) == [0, 1024, 1032, 1036, 1037]
