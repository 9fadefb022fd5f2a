"""Benchmark decontamination by winnowing.

A document is contaminated where it repeats a window of consecutive benchmark
words. Of the word k-grams of every text, winnowing keeps the minimum hash per
sliding window as a fingerprint; any shared stretch of a full benchmark window
is certain to share one. Document fingerprints are joined to those of the
benchmark, and each match is extended to the full windows around it. Benchmark
items shorter than one window count as a window of their own length and are
looked up whole.

The benchmark is usually small and goes to the executors whole. A larger one
goes there in blocks of bounded size, one after the other: each block takes a
pass over the documents, whose marks are written before the block is let go.
So a benchmark may have any size, and no machine holds more than one block.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.textbytes import byte_codes, slices, span_hashes, word_spans
from ledgerlens.session import checkpoint_root

#: Bytes of benchmark text that go to the executors in one block.
BLOCK_BYTES = 16 << 20
GRAM_WORDS = 7

_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True
_CODES = byte_codes(lower_ascii=True)


class HashTable:
    """Sorted distinct hashes with a bit per prefix, so that most misses cost one look-up."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.hashes >> np.uint64(42)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that are in the table, and where they are in it."""
        maybe = np.flatnonzero(self.seen[hashes >> np.uint64(42)])
        if not len(maybe):
            return maybe, maybe
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        same = self.hashes[at] == hashes[maybe]
        return maybe[same], at[same]


@dataclass
class BenchmarkBlock:
    """Fingerprints of the full windows, and per window length its hashes with their items."""

    window: int
    fingerprints: HashTable
    windows: dict[int, tuple[HashTable, np.ndarray, np.ndarray]]
    items: list[str]


def _words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_spans(data, rows, _WORD)
    return span_hashes(_CODES[data], starts, ends), first


def _grams(words: np.ndarray, size: int) -> np.ndarray:
    at = np.arange(max(0, len(words) - size + 1))
    return span_hashes(words, at, at + size)


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``size`` neighbours, by doubling."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def fingerprint_positions(grams: np.ndarray, size: int) -> np.ndarray:
    """Positions that hold the minimum of some window of ``size`` grams, ties included."""
    if len(grams) < size:
        return np.empty(0, np.int64)
    low = _sliding(grams, size, np.minimum)
    edge = np.zeros(size - 1, np.uint64)
    return np.flatnonzero(grams == _sliding(np.concatenate([edge, low, edge]), size, np.maximum))


def benchmark_block(items: list[tuple[str, str]], window: int) -> BenchmarkBlock:
    """Index (item id, text) pairs for look-ups."""
    size = min(GRAM_WORDS, window)
    prints, by_length = [np.empty(0, np.uint64)], {}
    names = sorted({name for name, _ in items})
    number = {name: i for i, name in enumerate(names)}
    for name, text in items:
        for data, rows in slices(pa.array([text], pa.string())):
            words, _ = _words(data, rows)
            if not len(words):
                continue
            length = min(window, len(words))
            hashes = np.unique(_grams(words, length))
            by_length.setdefault(length, []).append((hashes, np.full(len(hashes), number[name])))
            if length == window:
                grams = _grams(words, size)
                prints.append(grams[fingerprint_positions(grams, window - size + 1)])
    windows = {}
    for length, found in by_length.items():
        hashes, owner = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(hashes, kind="stable")
        table = HashTable(hashes)
        windows[length] = table, np.append(np.searchsorted(hashes[order], table.hashes), len(order)), owner[order]
    return BenchmarkBlock(window, HashTable(np.concatenate(prints)), windows, names)


def _occurrences(block: BenchmarkBlock, words: np.ndarray, left: np.ndarray):
    """(start, length, table row) of every benchmark window; ``left``: words from each to its text's end."""
    size = min(GRAM_WORDS, block.window)
    for length, (table, _, _) in block.windows.items():
        if len(words) < length:
            continue
        if length < block.window:
            starts, row = table.find(_grams(words, length))
        else:
            grams = _grams(words, size)
            prints = fingerprint_positions(grams, block.window - size + 1)
            hits = prints[block.fingerprints.find(grams[prints])[0]]
            around = (hits[:, None] - np.arange(block.window - size + 1)).ravel()
            around = np.unique(around[(around >= 0) & (around <= len(words) - length)])
            found, row = table.find(span_hashes(words, around, around + length))
            starts = around[found]
        inside = left[starts] >= length
        yield starts[inside], length, row[inside]


def contamination(shared: Broadcast, text: Column | str, before: Column) -> Column:
    """Column ``struct<n_words long, n_hit long, items array<string>, hits array<long>>``.

    ``shared`` is a broadcast benchmark block. ``hits`` has start and end of
    the hit stretches, counted in words; those of earlier blocks are given as
    ``before`` and taken in.
    """
    @F.arrow_udf("n_words long, n_hit long, items array<string>, hits array<long>")
    def look(texts: pa.Array, before: pa.Array) -> pa.Array:
        block = shared.value
        counts, hit_counts, names, stretches = [], [], [], []
        done = 0
        for data, rows in slices(texts):
            words, first = _words(data, rows)
            sizes = np.diff(first)
            left = np.repeat(first[1:], sizes) - np.arange(len(words))
            change = np.zeros(len(words) + 1, np.int64)
            pairs = [np.empty((0, 2), np.int64)]
            for starts, length, row in _occurrences(block, words, left):
                np.add.at(change, starts, 1)
                np.add.at(change, starts + length, -1)
                _, bounds, owner = block.windows[length]
                doc = np.searchsorted(first, starts, "right") - 1
                each = np.unique(np.stack([doc, row], 1), axis=0)
                many = bounds[each[:, 1] + 1] - bounds[each[:, 1]]
                at = np.repeat(bounds[each[:, 1]], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                pairs.append(np.stack([np.repeat(each[:, 0], many), owner[at]], 1))
            found = np.unique(np.concatenate(pairs), axis=0)
            cuts = np.searchsorted(found[:, 0], np.arange(len(sizes) + 1))
            for i in range(len(sizes)):
                earlier = before[done + i].as_py()
                for a, b in zip(earlier[::2], earlier[1::2]):
                    change[first[i] + a] += 1
                    change[first[i] + b] -= 1
            hit = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
            total = np.concatenate([[0], np.cumsum(hit[1:-1])])
            edge_mask = hit[1:] != hit[:-1]
            edges = np.flatnonzero(edge_mask)
            for i in range(len(sizes)):
                a, b = int(first[i]), int(first[i + 1])
                n_hit = int(total[b] - total[a])
                own = []
                if n_hit:
                    own = edges[np.searchsorted(edges, a, "right"):np.searchsorted(edges, b)].tolist()
                    own = [a] * bool(hit[a + 1]) + own + [b] * bool(hit[b])
                counts.append(b - a)
                hit_counts.append(n_hit)
                names.append([block.items[k] for k in found[cuts[i]:cuts[i + 1], 1]])
                stretches.append([x - a for x in own])
            done += len(sizes)
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(hit_counts, pa.int64()),
             pa.array(names, pa.list_(pa.string())), pa.array(stretches, pa.list_(pa.int64()))],
            ["n_words", "n_hit", "items", "hits"])

    return look(text, before)


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = 13, min_percent: int = 5,
                       into: str = "contamination") -> DataFrame:
    """Add struct column ``into``: n_words, n_hit, items, hits and ``contaminated``.

    A document is contaminated if at least ``min_percent`` of its words lie
    in benchmark windows, and one at least. NULL and wordless texts never
    are; benchmark items without words match nothing.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                             F.col(item_text).alias("text")).where(F.col("text").isNotNull())
    blocks = ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES) or 1
    nothing = F.struct(F.array().cast("array<string>").alias("items"), F.array().cast("array<long>").alias("hits"))
    marked, so_far = docs, nothing
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == k).collect()
        shared = spark.sparkContext.broadcast(benchmark_block([tuple(r) for r in rows], window))
        found = contamination(shared, F.col(text), so_far["hits"])
        marked = marked.withColumn(into, found.withField("items", F.array_sort(F.array_distinct(
            F.concat(so_far["items"], found["items"])))))
        so_far = F.col(into)
        if blocks > 1:
            marked = marked.checkpoint()
            shared.destroy()
    hit, words = F.col(f"{into}.n_hit"), F.col(f"{into}.n_words")
    return marked.withColumn(into, F.col(into).withField(
        "contaminated", (hit > 0) & (hit * 100 >= words * min_percent)))
