"""Hard negatives for contrastive training, by exact scores of every candidate.

An anchor's positives are the rows of its own label that are most like it. For
each positive, the hard negatives are the best rows of other labels within a
share of the positive's score, so that they are close but hardly mislabelled.

Scores are inner products of small whole numbers, by the method of the Four
Russians. Each group of eight dimensions has a table per anchor with the sums
of all 256 subsets of the anchor's components. Candidates are stored as bit
planes: one byte holds the same bit of eight components. A byte picks a sum
from the table, and the planes are added up with shifts. The result is the
full score, not an estimate.

Anchors and candidates meet in blocks of bounded size. The first pass scores
pairs of equal label only, the second all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

#: Rows per block: a block of scores takes some 32 MB.
CANDIDATES, ANCHORS = 4096, 1024
#: Components below this size keep scores over up to a thousand dimensions within 64 bits.
LARGEST = 1 << 20
#: Candidates scored at once, so that sums stay in the processor's cache.
STRIPE = 512


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bytes [plane, group of eight dimensions, row] of whole numbers [row, dimension] in two's complement."""
    n = 1 + max(int(values.max(initial=0)).bit_length(), int(~values.min(initial=0)).bit_length())
    return np.stack([np.packbits((values >> b & 1).astype(np.uint8), axis=1, bitorder="little").T for b in range(n)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Table [group, subset, anchor] of the sums over every subset of each eight dimensions."""
    rows, dims = anchors.shape
    padded = np.zeros((rows, -(-dims // 8) * 8), anchors.dtype)
    padded[:, :dims] = anchors
    groups = padded.T.reshape(-1, 8, rows)
    table = np.zeros((len(groups), 256, rows), anchors.dtype)
    for i in range(8):
        table[:, 1 << i:2 << i] = table[:, :1 << i] + groups[:, i, None]
    return table


def scores(planes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Inner products [row, anchor] of rows given as ``bit_planes`` with anchors given as ``subset_sums``."""
    out = np.empty((planes.shape[2], table.shape[2]), table.dtype)
    picked = np.empty((min(STRIPE, len(out)), out.shape[1]), table.dtype)
    for at in range(0, len(out), STRIPE):
        total = out[at:at + STRIPE]
        here = picked[:len(total)]
        total[:] = 0
        for b in reversed(range(len(planes))):
            for sums, byte in zip(table, planes[b, :, at:at + STRIPE]):
                np.take(sums, byte, axis=0, out=here, mode="clip")
                total += here
            if b == len(planes) - 1:  # the highest bit of two's complement is negative
                np.negative(total, out=total)
            if b:
                total <<= 1
    return out


def _in_blocks(rows: DataFrame, count: int, size: int, dims: int, planes: bool = False) -> DataFrame:
    """Rows packed by ``size`` into the bytes of their ids, labels, vectors and, if there, positives; by id in each block.

    ``count`` is about how many rows there are.
    """
    names = ["ids", "labels", "vectors", "positives"]

    def block(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by("id")
        vectors = pc.list_flatten(table["vector"]).to_numpy().reshape(-1, dims)
        if np.abs(vectors).max() >= LARGEST:
            raise ValueError(f"components must be smaller than {LARGEST} for exact scores")
        known = pc.list_flatten(table["positives"]).to_numpy() if "positives" in table.column_names else np.empty(0, np.int64)
        return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (
            table["id"].to_numpy(), table["label"].to_numpy(), bit_planes(vectors) if planes else vectors, known)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, new]) if held is not None else new
            while len(held) >= size:
                yield block(held.slice(0, size))
                held = held.slice(size)
        if held is not None and len(held):
            yield block(held)

    packed = rows.repartition(-(-count // size) or 1).mapInArrow(pack, ", ".join(f"{n} binary" for n in names))
    return packed.checkpoint()


def _meet(candidates: DataFrame, anchors: DataFrame, dims: int, use, schema: str) -> DataFrame:
    """``use(candidate ids, labels, planes, anchor ids, labels, vectors, positives)`` for every two blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for c_ids, c_labels, c_planes, _, a_ids, a_labels, a_vectors, known in zip(*batch.columns):
                whole = lambda x: np.frombuffer(x.as_buffer(), np.int64)
                n, m = len(whole(c_ids)), len(whole(a_ids))
                planes = np.frombuffer(c_planes.as_buffer(), np.uint8).reshape(-1, -(-dims // 8), n)
                found = use(whole(c_ids), whole(c_labels), planes, whole(a_ids), whole(a_labels),
                            whole(a_vectors).reshape(m, dims), whole(known).reshape(m, -1, 2))
                for columns in found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = [field.split()[0] for field in schema.split(", ")]
    # Blocks of a stated set of anchors against blocks of all rows: every pair has to be scored.
    return candidates.crossJoin(anchors.toDF(*[f"anchor_{c}" for c in anchors.columns])).mapInArrow(run, schema)


def _narrow(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """``vectors`` in 32 bits if no score can leave them."""
    largest = int(np.abs(vectors).sum(1).max(initial=0)) << len(planes)
    return vectors.astype(np.int32) if largest < 1 << 31 else vectors


def _best_of_same_label(most: int):
    def use(ids, labels, planes, a_ids, a_labels, vectors, _):
        vectors = _narrow(vectors, planes)
        for label in np.intersect1d(labels, a_labels):
            rows, anchors = np.flatnonzero(labels == label), np.flatnonzero(a_labels == label)
            found = scores(np.ascontiguousarray(planes[:, :, rows]), subset_sums(vectors[anchors])).astype(np.int64)
            # Rows are in order of their ids, so this puts the smaller id first among equal scores.
            rank = np.arange(len(rows))[:, None] - found * len(rows)
            rank[ids[rows][:, None] == a_ids[anchors]] = np.iinfo(np.int64).max
            best = np.argpartition(rank, min(most, len(rows)) - 1, axis=0)[:most]
            real = np.take_along_axis(rank, best, 0) < np.iinfo(np.int64).max
            yield (np.broadcast_to(a_ids[anchors], best.shape)[real], ids[rows][best][real],
                   np.take_along_axis(found, best, 0)[real])
    return use


def _best_below_positives(most: int, low: int, high: int):
    def use(ids, labels, planes, a_ids, a_labels, vectors, positives):
        found = scores(planes, subset_sums(_narrow(vectors, planes)))
        known = positives[:, :, 0]
        # Bounds in whole numbers. Where a positive's score is negative, no score lies between them.
        floor, top = -(-low * known // 100), high * known // 100
        near = (found >= floor.min(1)) & (found <= top.max(1)) & (labels[:, None] != a_labels)
        anchor, row = np.nonzero(near.T)
        ends = np.searchsorted(anchor, np.arange(len(a_ids) + 1))
        out = []
        for a, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
            if start == end:
                continue
            rows = row[start:end]
            below = -found[rows, a].astype(np.int64)
            order = np.argsort(below, kind="stable")
            rows, below = rows[order], below[order]
            for k, at in enumerate(np.searchsorted(below, -top[a])):
                some = slice(at, at + most)
                fits = -below[some] >= floor[a, k]
                out += [(a_ids[a], positives[a, k, 1], known[a, k], ids[r], -b)
                        for r, b in zip(rows[some][fits], below[some][fits])]
        if out:
            yield np.array(out, np.int64).T
    return use


def mine_hard_negatives(vectors: DataFrame, anchors: Column, row_id: str = "id", vector: str = "vector", label: str = "label",
                        positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """The first ``negatives`` rows of other labels for each anchor and each of its first ``positives``.

    ``vectors`` has whole numbers as ids and labels, and vectors of whole
    numbers. ``anchors`` is a condition on its columns. Higher inner products
    with the anchor come first, and smaller ids among equal ones. Positives
    are other rows of the anchor's label; negatives score from ``low`` to
    ``high`` percent of the positive.

    Columns: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score. Pairs without a fitting negative have
    no row. Rows with a NULL id, label, vector or component take no part. Of
    rows with the same id, the one with the smallest label and vector counts.
    Shorter vectors are filled up with zeros. Other columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    given = vectors.select(F.col(row_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                           F.col(vector).cast("array<long>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    given = given.where("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    n, n_anchors, dims = given.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector"))).first()
    dims = max(dims or 0, 1)
    filled = F.when(F.size("vector") == dims, F.col("vector")).otherwise(
        F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("vector"))))
    rows = (given.groupBy("id").agg(F.min(F.struct("label", filled.alias("vector"), "anchor")).alias("x"))
            .select("id", "x.*"))
    chosen = rows.where("anchor").drop("anchor")
    candidates = _in_blocks(rows.drop("anchor"), n, CANDIDATES, dims, planes=True)

    same = _meet(candidates, _in_blocks(chosen, n_anchors, ANCHORS, dims), dims, _best_of_same_label(positives),
                 "anchor_id long, id long, score long")
    first = lambda keys, order, most: F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) <= most
    best = same.withColumn("first", first(["anchor_id"], [F.desc("score"), "id"], positives)).where("first")
    none = F.array(F.lit(-1).cast("long"), F.lit(-1).cast("long"))
    known = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.array("score", "id")).alias("found")).select(
        "id", F.flatten(F.concat("found", F.array_repeat(none, F.lit(positives) - F.size("found")))).alias("positives"))
    found = _meet(candidates, _in_blocks(chosen.join(known, "id"), n_anchors, ANCHORS, dims), dims,
                  _best_below_positives(negatives, low, high),
                  "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    keys = ["anchor_id", "positive_id"]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("negative_score"), "negative_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= negatives)
            .select(*keys, "rank", "negative_id", "positive_score", "negative_score"))


def whole_components(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component as a whole number; NULL if one is NULL or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.transform(F.when(~bad, vector), lambda x: F.floor(scale * x.cast("double")))
