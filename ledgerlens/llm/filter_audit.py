"""How filters of a corpus interact: what each removes, in every order they can run in.

Which filters a document fails says all that matters, so documents are first
counted per combination of failures. For n filters there are 2^n sets of
filters that may already have run. An edge leads from each such set to the
same set with one filter more, and what that filter removes there doesn't
depend on the order of the earlier ones. Counting the paths that reach a set
and that leave it says how many orders use an edge. That weight sums removals
over all orders without walking them, and the steps of a single order are read
from the same edges.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import let
from ledgerlens.session import checkpoint_root

_SPACE = r"[\x20\x09-\x0D]+"


def paths(n: int) -> tuple[np.ndarray, np.ndarray]:
    """For every set of ``n`` filters, in how many orders it can be reached and left.

    Sets are bit masks. A set is reached through those with one filter less,
    and left through those with one more.
    """
    reached, left = np.zeros(1 << n, np.int64), np.zeros(1 << n, np.int64)
    reached[0] = left[-1] = 1
    for s in range(1, 1 << n):
        reached[s] = sum(reached[s ^ 1 << f] for f in range(n) if s >> f & 1)
    for s in reversed(range((1 << n) - 1)):
        left[s] = sum(left[s | 1 << f] for f in range(n) if not s >> f & 1)
    return reached, left


def audit_orders(failures: DataFrame, filters: Sequence[str], measures: Sequence[str] = (), part: str = "part",
                 documents: str = "documents") -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there.

    ``failures`` has a column per filter that tells whether it removes the
    documents of a row, and the number of ``documents`` the row stands for.
    ``measures`` are further counts of them, such as labelled ones. Rows of
    one part and combination are added up.

    Columns: ``part``, ``filter_order`` (the filters' names, joined), ``step``
    from 1, ``kept`` after the step, ``removed`` by it, ``redundant`` (fail
    the filter, but were gone), ``unique_fails`` (fail this filter only),
    ``<measure>_lost`` per measure, and ``shapley``: what the filter removes,
    summed over all orders. Rows grow with n! for n filters, and memory with
    2^n, so this suits up to about seven. A NULL failure counts as passed.
    """
    n = len(filters)
    mask = sum((F.when(F.col(f), F.lit(1 << i)).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    counts = [documents, *measures]
    cells = (failures.groupBy(F.col(part).alias("part"), mask.alias("mask"))
             .agg(*[F.sum(c).cast("long").alias(f"n{i}") for i, c in enumerate(counts)]))
    per_part = cells.groupBy("part").agg(F.collect_list(F.struct("mask", *[f"n{i}" for i in range(len(counts))])).alias("cells"))

    every, bits = np.arange(1 << n), 1 << np.arange(n)
    reached, left = paths(n)
    orders = np.array(list(permutations(range(n))), np.int64).reshape(-1, n)
    before = np.concatenate([np.zeros((len(orders), 1), np.int64), np.cumsum(1 << orders, 1)[:, :-1]], 1).ravel()
    step_filter = orders.ravel()
    after = before | 1 << step_filter
    labels = pa.array(["".join(filters[f] for f in order) for order in orders for _ in order])
    steps = np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))
    #: [set, combination]: whether documents with these failures are left once the set has run.
    stays = (every[:, None] & every[None, :] == 0).astype(np.int64)
    names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
             *[f"{m}_lost" for m in measures], "shapley"]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, found in zip(batch[0], batch[1]):
                table = np.zeros((1 << n, len(counts)), np.int64)
                for cell in found.as_py():
                    table[cell["mask"]] = [cell[f"n{i}"] or 0 for i in range(len(counts))]
                kept = stays @ table
                removed = kept[before] - kept[after]
                fails = np.array([table[every & b > 0, 0].sum() for b in bits], np.int64)
                shapley = np.array([sum(int(reached[s] * left[s | b]) * int(kept[s, 0] - kept[s | b, 0])
                                        for s in every[every & b == 0].tolist()) for b in bits.tolist()], np.int64)
                columns = [kept[after, 0], removed[:, 0], fails[step_filter] - removed[:, 0], table[bits, 0][step_filter],
                           *removed[:, 1:].T, shapley[step_filter]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(steps), batch[0].type), labels, pa.array(steps), *map(pa.array, columns)], names)

    kind = failures.schema[part].dataType.simpleString()
    return per_part.mapInArrow(walk, ", ".join(
        f"`{c}` {kind if c == 'part' else 'string' if c == 'filter_order' else 'int' if c == 'step' else 'long'}" for c in names))


def text_failures(text: Column) -> Column:
    """Whether a text is too short, too repetitive, too loud or holds symbols, as a struct of four flags.

    ``short``: under 50 words. ``repetitive``: under 65 percent of its words
    are different. ``loud``: over 5 percent of its characters are A to Z.
    ``symbols``: it holds any of #$%&*|. Words are runs without ASCII white
    space.
    """
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    return let(words, lambda w: F.struct(
        (F.size(w) < 50).alias("short"), (100 * F.size(F.array_distinct(w)) < 65 * F.size(w)).alias("repetitive"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text)).alias("loud"),
        text.rlike("[#$%&*|]").alias("symbols")))


def corpus_failures(docs: DataFrame, labels: DataFrame, measures: Mapping[str, str], doc_id: str = "doc_id",
                    text: str = "text", part: str = "source") -> DataFrame:
    """Documents counted by ``part`` and by which of five filters they fail, ready for ``audit_orders``.

    The filters are those of ``text_failures`` and ``copy``: an earlier
    document, by id, has the same text, whatever its part. ``measures`` are
    SQL conditions on the columns of ``labels``; a document has one if any of its
    label rows meets it. NULL and empty texts are the same text, and so are
    NULL and empty parts. A missing id comes before all others; of rows with
    the same id and text, all but one count as copies.

    Copies are never joined with each other. All documents are counted as
    copies first, and the first document of each text is then taken out again.
    """
    checkpoint_root(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.unhex(F.sha2(whole, 256)).alias("same"), text_failures(whole).alias("fails"))
    marks = labels.groupBy(F.col(doc_id).alias("doc_id")).agg(
        *[F.max(F.coalesce(F.expr(c), F.lit(False)).cast("long")).alias(m) for m, c in measures.items()])
    one = {"documents": F.lit(1).cast("long"), **{m: F.coalesce(m, F.lit(0)) for m in measures}}
    # One row per text and part, so a text that is everywhere takes as many rows as there are parts.
    texts = (rows.join(marks, "doc_id", "left").withColumns(one).groupBy("same", "part", "fails")
             .agg(*[F.sum(m).alias(m) for m in one], F.min(F.struct("doc_id", *one)).alias("first")).checkpoint())
    copy, no_copy = F.lit(True).alias("copy"), F.lit(False).alias("copy")
    firsts = (texts.groupBy("same", "fails").agg(F.min(F.struct("first.doc_id", "part", "first")).alias("x"))
              .select("x.part", "fails", *[F.col(f"x.first.{m}").alias(m) for m in one]))
    counted = texts.select("part", "fails.*", copy, *one).unionByName(
        firsts.select("part", "fails.*", copy, *[(-F.col(m)).alias(m) for m in one])).unionByName(
        firsts.select("part", "fails.*", no_copy, *one))
    return counted
