"""Packing tokenised documents into training sequences by the sum-of-squares rule.

Documents are tokenised and, only if longer than a sequence, cut into pieces.
Pieces are then dealt out evenly over tasks, and each task fills its own
sequences: a piece goes where the squared counts of open sequences per
remaining gap add up to the least afterwards. That keeps open sequences
spread over many different gaps, so later pieces find one they fill exactly.
Each task takes long pieces first and tops up with short ones.

Only lengths and checksums travel between tasks, never tokens or text.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.stream_packing import byte_letters

#: Words whose tokens a task remembers; others are encoded anew in each batch.
KNOWN_WORDS = 1_500_000
#: Stands between words that are encoded together; a word of its own for the tokenizer.
MARK = "\x01"


class WordEncoder:
    """Token ids of whole texts, looked up word by word.

    For tokenizers that never merge across white space. Texts are cut at
    blanks and line ends only, and the tokenizer itself encodes every
    distinct piece, many at a time.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.mark, = self._ids(MARK)
        # With a suffix on the last token of each word, words of letters need no mark between them.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.has_last = bool(self.last.any())
        self.lower = self._word_ranks(suffix, vocabulary) if self.has_last else None
        # Case and closing punctuation multiply the distinct words. Where the
        # tokenizer treats both apart from the letters, stems are enough.
        self.folds = all(np.array_equal(self._ids(a), np.concatenate([self._ids(x) for x in b]))
                         for a, b in (("Rain", ["rain"]), ("rain,", ["rain", ","]), ("7.", ["7", "."]), ("-.,", ["-.,"])))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _word_ranks(self, suffix: str, vocabulary: dict[str, int]) -> tiktoken.Encoding | None:
        """The same merges for words in lower case that end in a zero byte, in a faster library; None if ids differ."""
        letters = byte_letters()
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {}
        for token, i in vocabulary.items():
            bare = token.removesuffix(suffix) or token
            if token not in special and letters.keys() >= set(bare):
                ranks[bytes(map(letters.__getitem__, bare)) + b"\0" * (bare != token)] = i
        if len(ranks) + len(special) != len(vocabulary):
            return None
        words = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        same = words.encode_ordinary("rain\0\u00e9t\u00e9\0unforeseeably\0") == self._ids("rain \u00e9t\u00e9 unforeseeably").tolist()
        return words if same else None

    def _learn(self, words: list[str]) -> None:
        lower, plain, rest = [], [], []
        for word in words:
            small = word.lower()
            letters = self.has_last and small.isalpha() and unicodedata.is_normalized("NFC", word)
            (rest if not letters else lower if self.lower and small == word else plain).append(word)
        for at in range(0, len(lower), 1000):
            some = lower[at:at + 1000]
            ids = np.array(self.lower.encode_ordinary("\0".join(some) + "\0"), "<u4")
            self._divide(some, ids, (np.flatnonzero(self.last[ids]) + 1).tolist(), 0)
        for at in range(0, len(plain), 1000):
            some = plain[at:at + 1000]
            ids = self._ids(" ".join(some))
            stops = np.flatnonzero(self.last[ids]) + 1
            if len(stops) == len(some):
                self._divide(some, ids, stops.tolist(), 0)
            else:  # the tokenizer takes some letter for something else
                rest += some
        for at in range(0, len(rest), 1000):
            some = [w for w in rest[at:at + 1000] if MARK not in w]
            ids = self._ids(f" {MARK} ".join(some))
            self._divide(some, ids, [*np.flatnonzero(ids == self.mark).tolist(), len(ids)], 1)
        self.known.update({w: self._ids(w).tobytes() for w in rest if MARK in w})

    def _divide(self, words: list[str], ids: np.ndarray, stops: list[int], skip: int) -> None:
        """Give each word its ids; ``skip`` ids stand between two words."""
        raw, start = ids.tobytes(), 0
        for word, stop in zip(words, stops):
            self.known[word] = raw[4 * start:4 * stop]
            start = stop + skip

    @staticmethod
    def _stem(word: str) -> tuple[str, str]:
        """An ASCII letter or digit string in lower case with its one comma or full stop; else the word.

        A capital I with a dot turns into two characters in lower case, and
        the tokenizer takes the second one together with what follows.
        """
        if word[-1:] in (",", ".") and word[:-1].isalnum() and word[-2] != "\u0130":
            return (word[:-1].lower() if word.isascii() else word[:-1]), word[-1]
        return (word.lower() if word.isascii() else word), ""

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of every text."""
        words = [text.replace("\n", " ").split(" ") for text in texts]
        new = list(set().union(*words).difference(self.known))
        if self.folds:
            stems = [self._stem(w) for w in new]
            extra = list({s for s, _ in stems}.union([",", "."]).difference(self.known))
            self._learn(extra)
            self.known.update({w: self.known[s] + (self.known[end] if end else b"") for w, (s, end) in zip(new, stems)})
            new += extra
        else:
            self._learn(new)
        out = [b"".join(map(self.known.__getitem__, some)) for some in words]
        if len(self.known) > KNOWN_WORDS:
            for word in new:
                self.known.pop(word, None)
        return out


#: Kept by a worker process from one task to the next.
_encoders: dict[str, WordEncoder] = {}


def _groups(texts: pa.Array, max_chars: int = 1 << 23) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size > max_chars:
            yield held
            held, size = [], 0
    if held:
        yield held


def token_pieces(text: Column | str, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> Column:
    """Column ``array<struct<length long, crc long>>``: a text's pieces of at most ``capacity`` tokens.

    ``end_id`` closes every document; NULL and empty texts consist of it
    alone. ``crc`` is the CRC-32 of the piece's ids as little-endian unsigned
    32-bit integers.
    """
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity

    @F.arrow_udf("array<struct<length: long, crc: long>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if tokenizer_path not in _encoders:
            _encoders[tokenizer_path] = WordEncoder(tokenizer_path)
        encoder = _encoders[tokenizer_path]
        for texts in batches:
            bounds, lengths, sums = [0], [], []
            for group in _groups(texts):
                for ids in encoder.encode(group):
                    ids += end
                    for at in range(0, len(ids), step):
                        piece = ids[at:at + step]
                        lengths.append(len(piece) // 4)
                        sums.append(zlib.crc32(piece))
                    bounds.append(len(lengths))
            yield pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())], ["length", "crc"]))

    return cut(text)


def sum_of_squares_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for every piece, longest pieces placed first.

    ``open_count[g]`` is the number of sequences with gap ``g``. Moving one
    from gap g to g - n changes the sum of squares by 2 * (count[g - n] -
    count[g]) + 2, and a new one by 2 * count[capacity - n] + 1; full
    sequences don't count. A new sequence is opened only if no open one has
    room.
    """
    open_count = np.zeros(capacity + 1, np.int64)
    holders: dict[int, list[int]] = defaultdict(list)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made = 0
    far = np.iinfo(np.int64).max
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        here = open_count[n:]
        change = np.where(here > 0, open_count[:capacity + 1 - n] - here, far)
        best = int(change.argmin())
        if change[best] == far:
            where, gap = made, capacity
            made += 1
        else:
            gap = best + n
            where = holders[gap].pop()
            open_count[gap] -= 1
        sequence[i], offset[i] = where, capacity - gap
        if gap > n:
            holders[gap - n].append(where)
            open_count[gap - n] += 1
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece of every document with its place in a sequence.

    Columns: doc_id, piece (from 0), start (tokens of the document before
    it), length, ids_crc32, sequence_id and offset. Offsets fill a sequence
    from 0 without gaps. Repeated rows and ids are packed like any others.
    """
    pieces = (docs.select(F.col(doc_id).alias("doc_id"),
                          F.posexplode(token_pieces(text, tokenizer_path, capacity, end_id)).alias("piece", "p"))
              .select("doc_id", "piece", (F.col("piece") * F.lit(capacity).cast("long")).alias("start"),
                      F.col("p.length").alias("length"), F.col("p.crc").alias("ids_crc32")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        sequence, offset = sum_of_squares_fit(table["length"].to_numpy(), capacity)
        sequence += TaskContext.get().partitionId() << 32
        yield from (table.append_column("sequence_id", pa.array(sequence))
                    .append_column("offset", pa.array(offset)).to_batches(max_chunksize=1 << 16))

    kind = docs.schema[doc_id].dataType.simpleString()
    return pieces.hint("rebalance").mapInArrow(
        pack, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
