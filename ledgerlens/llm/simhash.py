"""Near-duplicate groups by SimHash, searched with the generalised pigeonhole principle.

Every text gets a 64-bit fingerprint of its word shingles. Two distinct
fingerprints are linked if they differ in few bits, and linked fingerprints
form groups.

Links are found without comparing all pairs. The bits are split into parts,
correlated bits together, and every part gets a threshold such that
fingerprints within the distance agree up to the threshold in at least one
part. A dynamic program picks the thresholds with the fewest estimated
candidates, from agreement statistics of all fingerprints. More data makes
fewer, wider parts cheaper, so the search adapts to the size of the corpus.

Exact copies collapse into one fingerprint first. Fingerprints that share a
part are compared in blocks of bounded size, however many they are, and each
block returns a spanning forest of its links instead of the links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.textbytes import slices, word_spans
from ledgerlens.session import checkpoint_root

BITS = 64
#: Most fingerprints of one bucket that a task compares with each other at once.
BLOCK_ROWS = 2048

_WORD = np.ones(256, bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False


def _majority(hashes: np.ndarray) -> int:
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column | str, shingle_words: int = 3, seed: int = 42) -> Column:
    """SimHash of a whole text as a signed 64-bit integer.

    A-Z are lower-cased, words are runs without ASCII white space, and each
    shingle of ``shingle_words`` words, repeats included, votes with the bits
    of its XXH64. Fewer words make one shingle; no words or NULL give 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        digest = partial(xxhash.xxh64_intdigest, seed=seed)
        out = []
        for data, rows in slices(texts):
            raw = data.tobytes().lower()
            for start, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
                joined = b" ".join(raw[start:end].split())
                if not joined:
                    out.append(0)
                    continue
                view = np.frombuffer(joined, np.uint8)
                starts, ends, _ = word_spans(view, np.array([0, len(view)]), _WORD)
                last = min(shingle_words, len(starts)) - 1
                found = [digest(joined[a:b]) for a, b in zip(starts.tolist(), ends[last:].tolist())]
                out.append(_majority(np.array(found, np.uint64)))
        return pa.array(out, pa.int64())

    return simhash(text)


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both of any two bits set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            rows += len(values)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(BITS * BITS + 1), pa.int32()),
                 pa.array(np.append(both.ravel(), rows).astype(np.int64))], ["cell", "n"])

    cells = (prints.select("fp").mapInArrow(count, "cell int, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    flat = np.zeros(BITS * BITS + 1)
    flat[cells["cell"]] = cells["n"]
    return int(flat[-1]), flat[:-1].reshape(BITS, BITS)


def _agreement(rows: int, both: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(two random fingerprints agree on a bit), and P(they agree on both of two bits)."""
    rows = max(rows, 1)
    one = np.diag(both) / rows
    p11 = both / rows
    p10, p01 = one[:, None] - p11, one[None, :] - p11
    return one ** 2 + (1 - one) ** 2, p11 ** 2 + p10 ** 2 + p01 ** 2 + (1 - p11 - p10 - p01) ** 2


def _grouped_bits(single: np.ndarray, pair: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into equal parts, greedily putting correlated bits together."""
    excess = pair - np.outer(single, single)
    free, groups = list(range(BITS)), []
    for k in range(parts):
        size = (BITS - sum(map(len, groups))) // (parts - k)
        group = [max(free, key=lambda b: excess[b, free].sum() - excess[b, b])]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: excess[b, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _within(group: list[int], single: np.ndarray, pair: np.ndarray, most: int) -> np.ndarray:
    """Estimated P(two random fingerprints differ in at most t bits of the group), t = 0..most.

    Every bit's chance to agree is taken given the bit before it.
    """
    chance = np.zeros(most + 1)
    chance[0] = 1.0
    for i, bit in enumerate(group):
        agree = single[bit] if i == 0 else pair[bit, group[i - 1]] / max(single[group[i - 1]], 1e-12)
        agree = min(agree, 1.0)
        chance[1:] = chance[1:] * agree + chance[:-1] * (1 - agree)
        chance[0] *= agree
    return np.cumsum(chance)


def search_plan(rows: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits with their thresholds, for the fewest estimated comparisons.

    With thresholds t, fingerprints within ``distance`` agree up to t in some
    part as long as the sum of t + 1 over the parts exceeds the distance. A
    part that isn't searched counts as t = -1.
    """
    single, pair = _agreement(rows, both)
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for parts in range(1, distance + 2):
        groups = _grouped_bits(single, pair, parts)
        # cost[s]: least cost of the parts so far with a sum of t + 1 of s.
        cost: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for group in groups:
            within = _within(group, single, pair, distance)
            probes = np.cumsum([comb(len(group), t) for t in range(distance + 1)])
            step: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for used, (so_far, chosen) in cost.items():
                for t in range(-1, distance - used + 1):
                    more = 0.0 if t < 0 else rows * (20.0 * probes[t] + rows * within[t] / 2)
                    option = (so_far + more, chosen + [(group, t)] * (t >= 0))
                    if used + t + 1 not in step or option[0] < step[used + t + 1][0]:
                        step[used + t + 1] = option
            cost = step
        if distance + 1 in cost and cost[distance + 1][0] < best[0]:
            best = cost[distance + 1]
    return best[1]


def _mask(bits: Iterable[int]) -> int:
    """The bits as a signed 64-bit integer."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(group: list[int], most: int) -> list[int]:
    """All masks with 0 to ``most`` of the group's bits set."""
    return [_mask(some) for t in range(most + 1) for some in combinations(group, t)]


def _signatures(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """One row per fingerprint, part and flipped value: where to look for its neighbours."""
    out = None
    for part, (group, threshold) in enumerate(plan):
        flips = F.explode(F.array(*[F.lit(m).cast("long") for m in _flips(group, threshold)]))
        value = F.col("fp").bitwiseAND(F.lit(_mask(group))).bitwiseXOR(F.col("flip"))
        rows = (prints.select("fp", flips.alias("flip"))
                .select(F.lit(part).alias("part"), value.alias("value"), "fp", (F.col("flip") == 0).alias("home")))
        out = rows if out is None else out.union(rows)
    return out


def _blocks(signatures: DataFrame) -> DataFrame:
    """Deal every bucket into pairs of blocks, so that no task gets a whole large one."""
    crowded = (signatures.groupBy("part", "value").agg(F.count("*").alias("n"))
               .where(F.col("n") > BLOCK_ROWS)
               .select("part", "value", F.ceil(F.col("n") / (BLOCK_ROWS / 2)).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fp", F.lit(1)), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0)))
                      .otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (signatures.join(crowded, ["part", "value"], "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("own", own).withColumn("other", other)
            .select("fp", "home", F.xxhash64("part", "value", F.least("own", "other"),
                                             F.greatest("own", "other")).alias("bucket")))


def _forest(prints: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked fingerprint with the smallest one its links lead to in this block."""
    nodes, at = np.unique(np.concatenate([prints[a], prints[b]]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, root[a], low)
        np.minimum.at(after, root[b], low)
        after = after[after]
        if (after == root).all():
            break
        root = after
    inner = root != np.arange(len(nodes))
    return nodes[inner], nodes[root[inner]]


def _links(buckets: np.ndarray, prints: np.ndarray, home: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare rows of equal bucket (sorted), at every offset until no bucket is that long."""
    left, right = [], []
    at = np.arange(len(buckets))
    for step in range(1, len(buckets)):
        at = at[at + step < len(buckets)]
        at = at[buckets[at] == buckets[at + step]]
        if not len(at):
            break
        close = np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= distance
        close &= home[at] | home[at + step]
        left.append(at[close])
        right.append(at[close] + step)
    if not left:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(left), np.concatenate(right)


def fingerprint_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``fp`` within ``distance`` bits."""
    rows, both = _bit_statistics(prints)
    plan = search_plan(rows, both, distance)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            if batch is not None:
                new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
                held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            if held is None or not len(held[0]):
                continue
            # The last bucket may go on in the next batch.
            cut = len(held[0]) if batch is None else int(np.searchsorted(held[0], held[0][-1]))
            ready, held = [x[:cut] for x in held], [x[cut:] for x in held]
            a, b = _links(ready[0], ready[1], ready[2], distance)
            if len(a):
                child, root = _forest(ready[1], a, b)
                yield pa.RecordBatch.from_arrays([pa.array(child), pa.array(root)], ["a", "b"])

    return (_blocks(_signatures(prints, plan)).repartition("bucket").sortWithinPartitions("bucket")
            .select("bucket", "fp", "home").mapInArrow(compare, "a long, b long"))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Columns ``doc_id``, ``text_hash``, ``fp``, ``root`` and ``component_id``, one row per document.

    ``root`` is the smallest fingerprint that links of at most ``distance``
    bits lead to and tells the groups apart. ``component_id`` is the smallest
    id among the group's documents; ``text_hash`` tells apart different texts
    under one id. Texts without words share fingerprint 0 and link like
    any other. A NULL id never names a group unless no member has another.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                         fingerprint(text, shingle_words).alias("fp")).checkpoint()
    prints = marked.groupBy("fp").agg(F.min("doc_id").alias("low")).checkpoint()
    roots = connected_components(fingerprint_links(prints, distance))
    grouped = (prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
               .select("fp", "low", F.coalesce("root", "fp").alias("root")))
    named = (grouped.join(grouped.groupBy("root").agg(F.min("low").alias("component_id")), "root")
             .select("fp", "root", "component_id"))
    return marked.join(named, "fp").select("doc_id", "text_hash", "fp", "root", "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest id stays.

    Ties between rows of one id go to the smaller text hash, and exactly
    repeated rows leave one. All columns are kept.
    """
    marked = near_duplicates(docs, doc_id, text, shingle_words, distance)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    kept = (marked.groupBy("root").agg(F.min(order).alias("first"))
            .select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash")))
    own = docs.withColumn("_row_hash", F.xxhash64(text))
    kept = own.join(kept, own[doc_id].eqNullSafe(F.col("_id")) & (F.col("_row_hash") == F.col("_hash")), "left_semi")
    return kept.dropDuplicates([doc_id, "_row_hash"]).drop("_row_hash")
