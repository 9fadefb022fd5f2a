"""Removing passages that repeat anywhere in the corpus, by hashing lines and sentences.

Texts are cut at line ends and, because passages get pasted into the middle
of paragraphs too, after sentences. Long sentences are cut further where the
words themselves say so: after a word triple whose hash is the lowest around.
So a passage gets the same cuts inside whatever stands around it. A unit is
normalised to its lower-case words, and its digest is grouped over all
documents; a short piece of a sentence counts together with those after it, so
that common phrases alone are no repeats. The occurrence in the smallest
document id, and there the first, stays. Every later one is marked,
and marked stretches of enough words are removed. What was removed is reported
as character offsets into the original text.

In scripts without blanks between words, such as Chinese, Japanese and Thai,
every character is cut and hashed like a word, and two count as one.

Only digests travel for grouping. Frequent units are reduced before the
shuffle, and the join that marks the occurrences can be split by Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import rekeyed
from ledgerlens.llm.textbytes import byte_codes, slices, span_hashes, word_spans

_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True
_CODES = byte_codes(lower_ascii=True)


#: A cut inside a sentence has the lowest hash among this many words on either side.
REACH = 4


def _sentence_ends(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Byte positions after which a sentence ends: line ends, blanks after . ! ?, ideographic stops, and text ends."""
    ends = data == 10
    ends[1:] |= (data[1:] == 32) & np.isin(data[:-1], (33, 46, 63))
    for stop in "\u3002\uff01\uff1f":
        a, b, c = stop.encode()
        ends[2:] |= (data[2:] == c) & (data[1:-1] == b) & (data[:-2] == a)
    return np.union1d(np.flatnonzero(ends) + 1, rows[1:])


def _words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and its size in half words: 1 for a character of a script without blanks."""
    starts, ends, _ = word_spans(data, rows, _WORD)
    lead = np.flatnonzero(data >= 0xE0)
    first, second = data[lead], data[np.minimum(lead + 1, len(data) - 1)]
    # Thai and Lao; Burmese and Khmer; kana and ideographs, but not Korean, which has blanks.
    single = lead[(first == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
                  | (first == 0xE1) & np.isin(second, (0x80, 0x81, 0x82, 0x9E, 0x9F))
                  | (first >= 0xE3) & (first <= 0xE9) | (first == 0xEF) | (first == 0xF0) & (second >= 0xA0)]
    if not len(single):
        return starts, ends, np.full(len(starts), 2)
    after = single + 3 + (data[single] == 0xF0)
    run_end = ends[np.searchsorted(starts, single, "right") - 1]
    every = np.union1d(np.union1d(starts, single), after[after < run_end])
    run_end = ends[np.searchsorted(starts, every, "right") - 1]
    return every, np.minimum(np.append(every[1:], len(data)), run_end), 2 - np.isin(every, single)


def _inner_cuts(words: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """Words that start a new unit inside a sentence; ``bound`` has the sentences' first words and the end."""
    sizes = np.diff(bound)
    at = np.arange(len(words))
    # The triple that ends at a word is compared only with triples of the same sentence.
    at = at[(at - np.repeat(bound[:-1], sizes) >= REACH + 2) & (np.repeat(bound[1:], sizes) - at > REACH)]
    last = np.arange(2, max(2, len(words)))
    triples = np.concatenate([np.zeros(2, np.uint64), span_hashes(words, last - 2, last + 1)])
    for step in range(1, REACH + 1):
        at = at[(triples[at] < triples[at - step]) & (triples[at] < triples[at + step])]
    return at + 1


def _units(data: np.ndarray, rows: np.ndarray, min_words: int):
    """All units with a word, and each row's first one.

    Per unit: start and end byte, words, digest, words under that digest, and
    the last unit under it. That is the unit itself, or for a piece of a
    sentence of fewer than ``min_words`` words one after it.
    """
    starts, ends, halves = _words(data, rows)
    words = span_hashes(_CODES[data], starts, ends)
    sentences = _sentence_ends(data, rows)
    cuts = _inner_cuts(words, np.concatenate([[0], np.searchsorted(starts, sentences)]))
    stops = np.union1d(sentences, starts[cuts])
    bound = np.concatenate([[0], np.searchsorted(starts, stops)])
    full = np.flatnonzero(np.diff(bound))
    begin, first_word, end_word = np.concatenate([[0], stops[:-1]])[full], bound[full], bound[full + 1]
    size = np.concatenate([[0], np.cumsum(halves)])
    sentence = np.searchsorted(sentences, begin, "right")
    last = np.minimum(np.searchsorted(size[end_word], size[first_word] + 2 * min_words - 1),
                      np.searchsorted(sentence, sentence, "right") - 1)
    last = np.maximum(last, np.arange(len(full)))
    digest = span_hashes(words, first_word, end_word[last]).view(np.int64)
    count = lambda stop: (size[stop] - size[first_word] + 1) // 2
    return begin, stops[full], count(end_word), digest, count(end_word[last]), last, np.searchsorted(begin, rows)


def unit_digests(text: Column | str, min_words: int) -> Column:
    """Digest and number of words of every unit of a text, in order."""
    kind = pa.list_(pa.struct([("digest", pa.int64()), ("words", pa.int32())]))

    @F.arrow_udf("array<struct<digest: long, words: int>>")
    def digests(texts: pa.Array) -> pa.Array:
        out = [pa.array([], kind)]
        for data, rows in slices(texts):
            _, _, _, digest, words, _, first = _units(data, rows, min_words)
            out.append(pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(digest), pa.array(words, pa.int32())], ["digest", "words"])))
        return pa.concat_arrays(out)

    return digests(text)


def _without_marked(text: Column | str, marked: Column, min_words: int, min_passage: int) -> Column:
    """``struct<kept, removed>``: the text without runs of marked units of ``min_passage`` words or more."""
    @F.arrow_udf("kept string, removed array<struct<start: int, end: int>>")
    def remove(texts: pa.Array, marked: pa.Array) -> pa.Array:
        kept, removed, done = [], [], 0
        for data, rows in slices(texts):
            begin, end, words, _, _, last, first = _units(data, rows, min_words)
            # Offsets count characters: bytes that don't continue one.
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            for i in range(len(rows) - 1):
                text = texts[done + i].as_py() or ""
                again = sorted({k for u in marked[done + i].as_py() or ()
                                for k in range(u, int(last[first[i] + u] - first[i]) + 1)})
                runs, k = [], 0
                while k < len(again):
                    stop = k
                    while stop + 1 < len(again) and again[stop + 1] == again[stop] + 1:
                        stop += 1
                    a, b = first[i] + again[k], first[i] + again[stop]
                    if words[a:b + 1].sum() >= min_passage:
                        runs.append(tuple(int(chars[x] - chars[rows[i]]) for x in (begin[a], end[b])))
                    k = stop + 1
                parts, at = [], 0
                for a, b in runs:
                    parts.append(text[at:a])
                    at = b
                kept.append("".join([*parts, text[at:]]))
                removed.append([{"start": a, "end": b} for a, b in runs])
            done += len(rows) - 1
        kinds = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(removed, kinds)], ["kept", "removed"])

    return remove(text, marked)


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             min_words: int = 10, min_passage: int = 25, into: str = "removed") -> DataFrame:
    """``docs`` with later repeats cut out of ``text`` and their offsets in column ``into``.

    Repeats within one document count too. Stretches of fewer than
    ``min_passage`` words stay, as short ones are common phrases. Pieces of a
    sentence are compared over ``min_words`` words at least. Rows repeated whole (same id and text) are one
    document and get the same result; a NULL id ranks first; a NULL text
    becomes empty.
    """
    keyed = docs.withColumn("_key", F.xxhash64(doc_id, text))
    units = (keyed.select(F.col(doc_id).alias("id"), F.col("_key").alias("key"),
                          F.posexplode(unit_digests(text, min_words)).alias("unit", "u"))
             .select("id", "key", "unit", "u.digest", "u.words"))
    repeated = (units.groupBy("digest", "words")
                .agg(F.min(F.struct("id", "key", "unit")).alias("first"), F.count("*").alias("n"))
                .where("n > 1").select(rekeyed("digest", "words").alias("same"), F.col("first.key").alias("first_key"),
                                       F.col("first.unit").alias("first_unit")))
    later = (units.select("key", "unit", rekeyed("digest", "words").alias("same")).join(repeated, "same")
             .where("key <> first_key or unit <> first_unit")
             .groupBy("key").agg(F.collect_list("unit").alias("_units")))
    cut = (keyed.join(later.withColumnRenamed("key", "_key"), "_key", "left")
           .withColumn("_cut", _without_marked(text, F.coalesce("_units", F.array().cast("array<int>")), min_words, min_passage)))
    return cut.withColumn(text, F.col("_cut.kept")).withColumn(into, F.col("_cut.removed")).drop("_key", "_units", "_cut")
