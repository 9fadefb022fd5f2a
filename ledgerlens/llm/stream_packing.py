"""Packing by laying all documents end to end and cutting at fixed lengths.

Each task tokenises its documents once, in a row, and cuts a piece wherever a
sequence is full. What is left at the end of a task fills no sequence yet.
Only these boundary records keep their token ids. Running sums over the tasks'
totals then number the full sequences and give every boundary record its place
among the rest, where it is cut once more. So every sequence is full but the
last ones, and no text is tokenised, sorted or shuffled twice.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerlens.session import checkpoint_root

#: How byte-level tokenizers of this kind part a text before they merge bytes.
SPLITS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts that hold this run take the slower library, as the faster one fails on very long blanks.
_LONG_BLANK = re.compile(r"\s{2000}")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for letters from U+0100 on.
    """
    plain = [b for b in range(256) if chr(b) in ByteLevel.alphabet()]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteEncoder:
    """Token ids of texts by a byte-level tokenizer file.

    ``tiktoken`` gives the same ids from the same vocabulary several times
    faster than ``tokenizers``, which encodes the texts that hold a special
    token or very long blanks.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in self.tokenizer.get_vocab().items()
                 if token not in self.special}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special) or _LONG_BLANK.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.fast.encode_ordinary(text), "<u4")


#: Kept by a worker process from one task to the next.
_encoders: dict[str, ByteEncoder] = {}


def tail_bounds(rest: int) -> list[int]:
    """Where to cut the last ``rest`` tokens so that every length is a power of two, longest first."""
    bounds = [0]
    for bit in reversed(range(rest.bit_length())):
        if rest >> bit & 1:
            bounds.append(bounds[-1] + (1 << bit))
    return bounds


def _cut(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces within each task's own row of sequences; ``ids`` is filled where the sequence isn't full."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, task int, "
        "sequence_id long, offset long, ids binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _encoders:
            _encoders[tokenizer_path] = ByteEncoder(tokenizer_path)
        encoder = _encoders[tokenizer_path]
        task, sequence, filled = TaskContext.get().partitionId(), 0, 0
        open_pieces: list[tuple] = []
        done: list[tuple] = []
        names = schema.fieldNames()

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        types = None
        for some in batches:
            types = types or [some.schema.field(0).type, *[pa.int64()] * 4, pa.int32(), *[pa.int64()] * 2, pa.binary()]
            for key, text in zip(some[0], some[1]):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                start = 0
                while start < len(ids):
                    part = ids[start:start + capacity - filled]
                    open_pieces.append((key.as_py(), start, len(part), zlib.crc32(part), len(ids), task, sequence,
                                        filled, part))
                    start, filled = start + len(part), filled + len(part)
                    if filled == capacity:
                        done += [(*p[:-1], None) for p in open_pieces]
                        open_pieces, sequence, filled = [], sequence + 1, 0
                if len(done) >= 10_000:
                    yield batch(done)
                    done = []
        done += [(*p[:-1], p[-1].tobytes()) for p in open_pieces]
        if done:
            yield batch(done)

    return docs.mapInArrow(cut, schema)


def _cut_rest(pieces: DataFrame, capacity: int) -> DataFrame:
    """Boundary records cut where the sequences that they fill together end.

    ``offset`` is their place among all such records, ``rest`` the tokens of
    all, and ``sequence_id`` the first free number.
    """
    schema = pieces.drop("ids", "rest").schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batches:
            rows = []
            for row in some.to_pylist():
                ids, at, rest = row.pop("ids"), row["offset"], row.pop("rest")
                whole = rest // capacity
                tail = [whole * capacity + b for b in tail_bounds(rest % capacity)]
                done = 0
                while done < row["length"]:
                    if at < whole * capacity:
                        number, begin = divmod(at, capacity)
                        begin, end = number * capacity, (number + 1) * capacity
                    else:
                        k = int(np.searchsorted(tail, at, "right")) - 1
                        number, begin, end = whole + k, tail[k], tail[k + 1]
                    size = min(end - at, row["length"] - done)
                    part = ids[4 * done:4 * (done + size)]
                    rows.append(row | {"start": row["start"] + done, "length": size, "ids_crc32": zlib.crc32(part),
                                       "sequence_id": row["sequence_id"] + number, "offset": at - begin})
                    done, at = done + size, at + size
            fields = [some.schema.field(name) for name in schema.fieldNames()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    return pieces.mapInArrow(cut, schema)


def concatenate_and_cut(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text",
                        capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of every document with its place in a sequence of ``capacity`` tokens.

    Columns: doc_id, start (tokens of the document before the piece), length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers),
    doc_tokens, sequence_id and offset. ``end_id`` closes every document; NULL
    and empty texts consist of it alone. Offsets fill a sequence from 0
    without gaps. All sequences are full, but those of the last few tokens,
    whose lengths are different powers of two: sequences of such lengths
    need no padding. Repeated rows and ids are packed like any others, other
    columns are ignored, and an empty table gives none.

    The pieces, without their text, are checkpointed. The table of totals has
    one row of four numbers per task, so it is small enough to broadcast.
    """
    checkpoint_root(docs.sparkSession)
    pieces = _cut(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                  tokenizer_path, capacity, end_id).checkpoint()
    open_piece = F.col("ids").isNotNull()
    totals = pieces.groupBy("task").agg(
        F.coalesce(F.max(F.when(~open_piece, F.col("sequence_id") + 1)), F.lit(0)).alias("full"),
        F.coalesce(F.sum(F.when(open_piece, F.col("length"))), F.lit(0)).alias("left"))
    every, before = Window.partitionBy(F.lit(0)), Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.select("task", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("full", "left")],
                           F.sum("full").over(every).alias("all_full"), F.sum("left").over(every).alias("rest"))
    placed = pieces.join(F.broadcast(places), "task")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    whole = placed.where(~open_piece).select(*columns, (F.col("sequence_id") + F.col("full_before")).alias("sequence_id"), "offset")
    rest = placed.where(open_piece).select(*columns, F.col("all_full").alias("sequence_id"),
                                           (F.col("offset") + F.col("left_before")).alias("offset"), "rest", "ids")
    return whole.unionByName(_cut_rest(rest, capacity))
