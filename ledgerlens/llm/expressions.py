"""Small helpers for long SQL expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, also where ``use`` needs it for every array element."""
    return F.get(F.transform(F.array(value), use), 0)


def rekeyed(*columns: Column | str) -> Column:
    """The columns as one join key that no side is partitioned by yet.

    Spark splits frequent keys of a join only if it shuffles both sides for
    it. A side that was just grouped by the plain columns would keep its
    partitions and so prevent that. The columns must not be NULL.
    """
    return F.struct(*columns)


def running(values: Column, combine: Callable[[Column, Column], Column], block: int = 256) -> Column:
    """Running totals of a non-empty array of integers, under an associative ``combine`` such as a sum or maximum.

    Appending to an array copies it, so totals are first taken within blocks
    and then carried over from block to block. That keeps long arrays fast.
    """
    def totals(some: Column) -> Column:
        return F.aggregate(F.slice(some, 2, F.size(some)), F.slice(some, 1, 1), lambda done, x: F.concat(
            done, F.array(combine(F.element_at(done, -1), x))))

    blocks = let(values, lambda v: F.transform(F.sequence(F.lit(0), ((F.size(v) - 1) / block).cast("int")),
                                               lambda b: totals(F.slice(v, b * block + 1, block))))
    return let(blocks, lambda all_blocks: let(totals(F.transform(all_blocks, lambda b: F.element_at(b, -1))), lambda ends: F.flatten(
        F.transform(all_blocks, lambda b, i: F.when(i == 0, b).otherwise(F.transform(b, lambda x: combine(F.get(ends, i - 1), x)))))))
