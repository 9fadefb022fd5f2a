"""Grouped rates, shares, top-k selections and densified bins.

All of these are single declarative plans: partial aggregation happens on the
map side before any shuffle, grand totals are scalar subqueries (computed once
and inlined as a value, never a cross join or a single-partition window), and
top-k selections compile to ``TakeOrderedAndProject``, which keeps only k rows
per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import round_ratio


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def rate_by(df: DataFrame, keys: Sequence[Column | str], condition: Column,
            total: str = "total", hits: str = "left_count",
            rate: str = "attrition_rate_pct",
            extra: Sequence[Column] = ()) -> DataFrame:
    """Per group: row count, rows meeting ``condition`` and their rounded share.

    ``condition`` may be NULL for a row; only true counts. ``extra`` adds more
    aggregate columns to the same single pass.
    """
    grouped = df.groupBy(*_cols(keys)) if keys else df.groupBy()
    out = grouped.agg(
        F.count(F.lit(1)).alias(total),
        F.count_if(F.coalesce(condition, F.lit(False))).alias(hits),
        *extra,
    )
    return out.withColumn(rate, round_ratio(F.col(hits), F.col(total)))


def grand_total(df: DataFrame, value: Column) -> Column:
    """Scalar subquery holding ``value`` aggregated over all of ``df``.

    Evaluated once per query and inlined where it is used, so relating each
    group to the grand total needs neither a cross join nor a window that
    gathers every row into one partition.
    """
    return df.agg(value.alias("grand_total")).scalar()


def total_of_groups(value: str) -> Column:
    """Sum of ``value`` over all rows, beside each of them.

    For results whose size is fixed by the domain: one task adds up the few
    grouped rows, and the input behind them is read only once.
    """
    return F.sum(value).over(Window.partitionBy(F.lit(0)))


def share_of_total(df: DataFrame, value: str, out: str,
                   total: Column | None = None) -> DataFrame:
    """Append ``out`` = 100 * value / total, rounded to 2 places.

    ``total`` defaults to the sum of ``value`` over ``df``.
    """
    denom = total if total is not None else grand_total(df, F.sum(value))
    return df.withColumn(out, round_ratio(F.col(value), denom))


def value_counts(df: DataFrame, col: str, out_value: str | None = None,
                 n: str = "n", pct: str = "pct") -> DataFrame:
    """Frequencies of the non-NULL values of ``col`` with their share, largest first.

    Meant for categorical columns (statuses, types, kinds), whose number of
    distinct values does not grow with the data.
    """
    base = df.where(F.col(col).isNotNull())
    counts = base.groupBy(col).agg(F.count(F.lit(1)).alias(n))
    out = share_of_total(counts, n, pct, total=total_of_groups(n))
    if out_value and out_value != col:
        out = out.withColumnRenamed(col, out_value)
    return sort_small(out, F.col(n).desc(), F.col(out_value or col).asc())


def sort_small(df: DataFrame, *order: Column | str) -> DataFrame:
    """Order a result whose size is fixed by the domain, not the data volume.

    Reports with one row per category, month, band, type or season stay
    small however large the input grows. A global ``orderBy`` would first
    sample the result to plan a range shuffle; for such a result one task
    sorts it directly. Use ``orderBy`` for results that grow with the data
    (one row per customer, product or employee).
    """
    return df.coalesce(1).sortWithinPartitions(*order)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; ``order`` must end in unique keys."""
    return df.orderBy(*order).limit(k)


def arg_extreme(df: DataFrame, value: str, tie_breaker: Sequence[Column],
                label: str = "kind", high: str = "peak",
                low: str = "dip") -> DataFrame:
    """Two rows: the one with the largest and the one with the smallest ``value``."""
    top = top_k(df, [F.col(value).desc_nulls_last(), *tie_breaker], 1)
    bottom = top_k(df, [F.col(value).asc_nulls_last(), *tie_breaker], 1)
    return (top.withColumn(label, F.lit(high))
            .unionByName(bottom.withColumn(label, F.lit(low))))


def dense_bins(bins: DataFrame, aggregated: DataFrame, key: str) -> DataFrame:
    """Every bin of ``bins`` with its aggregate; empty bins get NULL measures.

    ``bins`` is the small, fixed list of labels; the left join keeps their
    order column and lets the caller fill counts with 0.
    """
    return bins.join(aggregated, on=key, how="left")
