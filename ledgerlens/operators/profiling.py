"""Table profiling: shape, types, filled and missing values, previews.

Each profile is one aggregation pass over the table (one ``count`` per
column in a single ``agg``), unpivoted into rows afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordered import exact_quantiles


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, Spark type, row count, non-NULL and NULL values.

    Empty or blank strings are values, not NULLs.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)])
    entries = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null"))
        for i, f in enumerate(fields)]))
    return (counts.select("_rows", entries.alias("e"))
            .select(F.lit(table_name).alias("table_name"), "e.column_name", "e.position",
                    "e.data_type", F.col("_rows").alias("rows"), "e.non_null",
                    (F.col("_rows") - F.col("e.non_null")).alias("nulls")))


def profile_nulls(df: DataFrame, only_missing: bool = False) -> DataFrame:
    """Missing values per column, optionally only the columns that have some."""
    out = profile_columns(df, "").select("column_name", "nulls")
    return out.where(F.col("nulls") > 0) if only_missing else out


def preview(df: DataFrame, order: Sequence[Column | str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-n, not a full sort)."""
    return df.orderBy(*order).limit(n)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct values of one column."""
    return df.select(col).distinct().orderBy(col)


def describe_exact(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles, max per column (exact quartiles)."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
        for c in cols])).alias("m")).select("m.column", "m.value")
    stats = long.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quartiles = exact_quantiles(long, "value", [0.25, 0.5, 0.75], group=["column"])
    return stats.join(quartiles, "column", "left").select(
        "column", "count", "mean", "std", "min", F.col("q0").alias("p25"),
        F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max")
