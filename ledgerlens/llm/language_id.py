"""Language identification with multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in a distributed aggregation over a
bounded sample of labelled rows and collects one number per language and
bucket. The log-probability matrix then goes to every executor, where whole
texts are scored in numpy batches. Its size is languages x buckets x 4 bytes.

Texts are lower-cased and everything but letters counts as a blank. A NULL
text or one without any letter is ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKET_BITS = 16
ORDERS = (1, 2, 3)
#: Characters scored at once.
SLICE_CHARS = 1 << 19

_SPREAD = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))
_letters: list[np.ndarray] = []


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their log priors, and log P(bucket | language) with a zero row at the end."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray


def _letter_table() -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def _buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket per n-gram (orders one after another), row offsets, and letters per row.

    N-grams that are blank or reach into the next row get the bucket after
    the last one.
    """
    low = [t.lower() for t in texts]
    rows = np.zeros(len(low) + 1, np.int64)
    np.cumsum([len(t) for t in low], out=rows[1:])
    chars = np.frombuffer("".join(low).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letter_table()[chars]
    chars = np.where(letter, chars, np.uint32(32))
    left = np.repeat(rows[1:], np.diff(rows)) - np.arange(len(chars))
    grams = np.full((len(ORDERS), len(chars)), 1 << BUCKET_BITS, np.int32)
    for k, order in enumerate(ORDERS):
        n = len(chars) - order + 1
        if n <= 0:
            continue
        code = np.full(n, order, np.uint32) * _SPREAD[0]
        some = np.zeros(n, bool)
        for i in range(order):
            code = (code ^ chars[i:i + n]) * _SPREAD[(i + 1) % 3]
            code ^= code >> np.uint32(15)
            some |= letter[i:i + n]
        keep = some & (left[:n] >= order)
        grams[k, :n][keep] = (code >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)[keep]
    counted = np.concatenate([[0], np.cumsum(letter)])
    return grams, rows, counted[rows[1:]] - counted[rows[:-1]]


def _text_slices(texts: pa.Array) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        value = text.as_py() or ""
        if held and size + len(value) > SLICE_CHARS:
            yield held
            held, size = [], 0
        held.append(value)
        size += len(value)
    if held:
        yield held


def _sampled(labelled: DataFrame, label: str, text: str, per_language: int) -> DataFrame:
    """About ``per_language`` different texts of each label, picked by a hash of the text.

    Copies are picked or left together, so they are neither counted nor kept.
    """
    sizes = labelled.groupBy(label).agg(F.approx_count_distinct(F.xxhash64(text)).alias("texts")).collect()
    share = F.lit(0.0)
    for row in sizes:
        share = F.when(F.col(label) == row[label], F.lit(per_language / row["texts"])).otherwise(share)
    draw = F.pmod(F.xxhash64(text), F.lit(1 << 20)) / float(1 << 20)
    return labelled.where(draw < share).dropDuplicates([label, text])


def fit(labelled: DataFrame, text: str = "text", label: str = "lang",
        per_language: int = 2000) -> LanguageModel:
    """Learn a model from rows that have a label and a text.

    ``per_language`` bounds the training sample: languages with more
    different texts contribute about that many. Rows without a label or text are ignored; no
    labelled rows at all give a model that answers ``und``.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).dropna()

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch.column(1).to_pylist(), object)
            done = 0
            for texts in _text_slices(batch.column(0)):
                grams, rows, _ = _buckets(texts)
                owner = np.repeat(np.arange(len(texts)), np.diff(rows))
                for name in set(labels[done:done + len(texts)]):
                    mine = (labels[done:done + len(texts)] == name)[owner]
                    found = np.bincount(grams[:, mine].ravel(), minlength=(1 << BUCKET_BITS) + 1)
                    totals[name] = totals.get(name, 0) + found
                done += len(texts)
        for name, found in totals.items():
            bucket = np.flatnonzero(found[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(bucket), pa.string()), pa.array(bucket, pa.int32()),
                 pa.array(found[bucket], pa.int64())], ["label", "bucket", "n"])

    counts = (_sampled(known, "label", "text", per_language)
              .mapInArrow(count, "label string, bucket int, n long")
              .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas())
    documents = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    languages = sorted(counts["label"].unique())
    table = np.ones((1 << BUCKET_BITS, len(languages)))
    table[counts["bucket"], [languages.index(x) for x in counts["label"]]] += counts["n"]
    weights = np.zeros(((1 << BUCKET_BITS) + 1, len(languages)), np.float32)
    weights[:-1] = np.log(table / table.sum(0))
    shares = np.array([documents[x] for x in languages], float)
    return LanguageModel(languages, np.log(shares / shares.sum()), weights)


def language(model: LanguageModel, text: Column | str, spark) -> Column:
    """Column ``struct<lang string, score double>``: the most likely language and its posterior."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        known = shared.value
        names, scores = [], []
        for part in _text_slices(texts):
            grams, rows, letters = _buckets(part)
            total = np.zeros((len(part), len(known.languages)))
            filled = np.flatnonzero(np.diff(rows))
            for order in grams if len(filled) and known.languages else ():
                total[filled] += np.add.reduceat(known.weights[order], rows[filled], axis=0, dtype=np.float64)
            if known.languages:
                total += known.priors
                best = total.argmax(1)
                odds = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
            for i in range(len(part)):
                sure = bool(letters[i]) and bool(known.languages)
                names.append(known.languages[best[i]] if sure else UNDETERMINED)
                scores.append(float(odds[i]) if sure else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])

    return predict(text)
