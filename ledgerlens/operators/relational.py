"""Small relational helpers that add a check or a convention to a Spark call.

Operators that are a single Spark call (``select``, ``where``, ``join``,
``na.fill``, ``unionByName`` ...) are used directly and have no wrapper.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import round_ratio
from ledgerlens.operators.aggregates import grand_total, top_k


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns, failing on a name the frame does not have.

    ``DataFrame.drop`` silently ignores unknown names, which hides typos in
    cleaning steps.
    """
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"cannot drop unknown columns {unknown}; columns are {df.columns}")
    return df.drop(*cols)


def crosstab(df: DataFrame, row: str, col: str, values: Sequence) -> DataFrame:
    """Count matrix of ``row`` by the listed ``values`` of ``col``; empty cells are 0.

    Listing the pivot values keeps the plan to one aggregation (Spark does
    not have to find the distinct values first) and fixes the column order.
    """
    return df.groupBy(row).pivot(col, list(values)).count().na.fill(0, [str(v) for v in values])


def map_values(c: Column, mapping: Mapping) -> Column:
    """Dictionary lookup as a column expression; NULL for unmapped values."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), c)


def parse_timestamp(c: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text into a zone-less timestamp; NULL when it does not parse."""
    return F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")


def share_in_partition(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Append ``out`` = 100 * value / sum(value) within the group of ``keys``."""
    group_total = F.sum(value).over(Window.partitionBy(*keys))
    return df.withColumn(out, round_ratio(F.col(value), group_total))


def lag_growth(df: DataFrame, order: str, value: str, out: str = "growth_pct") -> DataFrame:
    """Growth of ``value`` over the previous row in ``order``.

    The previous row is the one before, whatever the gap. Rows without a
    previous row are dropped; a previous value of 0 gives NULL. Meant for
    small ordered aggregates such as one row per month.
    """
    prev = F.lag(value).over(Window.orderBy(order))
    return (df.withColumn("_prev", prev).where(F.col("_prev").isNotNull())
            .withColumn(out, round_ratio(F.col(value) - F.col("_prev"), F.col("_prev")))
            .drop("_prev"))


def top_k_share(df: DataFrame, key: str, value: str, k: int,
                total_source: DataFrame | None = None,
                total_value: Column | None = None) -> DataFrame:
    """The top ``k`` keys by ``value`` with their joint total and share of the grand total.

    The grand total defaults to the sum of ``value`` over ``df``; pass
    ``total_source`` and ``total_value`` to take it from another table (for
    example one that includes rows with a NULL key).
    """
    top = top_k(df, [F.col(value).desc(), F.col(key).asc_nulls_first()], k)
    grand = grand_total(total_source if total_source is not None else df,
                        total_value if total_value is not None else F.sum(value))
    return (top.withColumn("top_total", F.sum(value).over(Window.partitionBy()))
            .withColumn("top_share_pct", round_ratio(F.col("top_total"), grand)))


def sliced_report(report, df: DataFrame, filters: Mapping[str | tuple[str, ...], Sequence],
                  *args, **kwargs) -> DataFrame:
    """Run ``report(df, ...)`` on the rows that pass every filter.

    ``filters`` maps a column to its allowed values, matched exactly as
    stored; NULL never matches. A tuple of columns matches when any of them
    holds an allowed value (a team playing on either side). An empty value
    list matches nothing, as an empty dashboard selection does.
    """
    keep = F.lit(True)
    for cols, values in filters.items():
        allowed = list(values)
        names = (cols,) if isinstance(cols, str) else tuple(cols)
        if not allowed:
            keep = F.lit(False)
            continue
        any_side = F.lit(False)
        for name in names:
            any_side = any_side | F.coalesce(F.col(name).isin(allowed), F.lit(False))
        keep = keep & any_side
    return report(df.where(keep), *args, **kwargs)
