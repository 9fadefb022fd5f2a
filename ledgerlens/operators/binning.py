"""Labelled bands, right-closed bins and equal-width histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

# Largest number of groups whose bin ranges are broadcast by ``histogram``.
MAX_BROADCAST_GROUPS = 100_000


def case_bands(rules: Sequence[tuple[Column, str]], default: str | None) -> Column:
    """First matching rule wins; rows matching none (NULL included) get ``default``."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def cut_bins(value: Column, edges: Sequence, labels: Sequence[str],
             include_lowest: bool = False) -> Column:
    """Label of the right-closed interval ``(edges[i], edges[i+1]]`` holding ``value``.

    With ``include_lowest`` the first interval also holds ``edges[0]``.
    Values outside the edges, and NULL, get NULL.
    """
    rules = []
    for i, label in enumerate(labels):
        lo, hi = F.lit(edges[i]), F.lit(edges[i + 1])
        low_ok = (value >= lo) if (i == 0 and include_lowest) else (value > lo)
        rules.append((low_ok & (value <= hi), label))
    return case_bands(rules, None)


def bin_table(spark, labels: Sequence[str], order_col: str, label_col: str) -> DataFrame:
    """The fixed list of bin labels with their 1-based order, as a DataFrame."""
    return spark.createDataFrame(
        [(i + 1, label) for i, label in enumerate(labels)],
        f"{order_col} int, {label_col} string")


def histogram(df: DataFrame, value: str, bins: int = 30,
              by: Sequence[str] = ()) -> DataFrame:
    """Equal-width histogram of ``value`` per group of ``by``.

    Each group's range [lo0, hi0] is its own min and max (widened by 0.5 on
    each side when they are equal) cut into ``bins`` bins of width
    w = (hi0 - lo0) / bins. Bin b covers lo0 + (b-1)w <= v < lo0 + bw; the
    last bin also holds hi0. Every bin is returned, count 0 when empty.

    The per-group range table has one row per group. It is materialised and
    counted first; up to ``MAX_BROADCAST_GROUPS`` rows it is broadcast, so
    the values are placed in bins where they are read, without a shuffle
    (a join on the group key would send a whole group to one task).
    Counting is map-side partial, so a hot group never lands in one task.
    """
    keys = list(by) or ["_all_rows"]
    if not by:
        df = df.withColumn("_all_rows", F.lit(0))
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    for k in keys:
        vals = vals.where(F.col(k).isNotNull())
    ranges = (vals.groupBy(*keys).agg(F.min("_v").alias("_mn"), F.max("_v").alias("_mx"))
              .withColumn("_lo0", F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5)
                          .otherwise(F.col("_mn")))
              .withColumn("_hi0", F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5)
                          .otherwise(F.col("_mx")))
              .withColumn("_w", (F.col("_hi0") - F.col("_lo0")) / bins)
              .select(*keys, "_lo0", "_hi0", "_w"))
    def lo_of(b: Column) -> Column:
        return F.col("_lo0") + (b - 1) * F.col("_w")

    def hi_of(b: Column) -> Column:
        return F.col("_lo0") + b * F.col("_w")

    guess = F.least(F.greatest(F.floor((F.col("_v") - F.col("_lo0")) / F.col("_w")) + 1,
                               F.lit(1)), F.lit(bins)).cast("int")
    # Settle values that floating point puts next to an edge, so that membership
    # follows the stated lo <= v < hi exactly.
    checkpoint_root(df.sparkSession)
    ranges = ranges.checkpoint()
    lookup = F.broadcast(ranges) if ranges.count() <= MAX_BROADCAST_GROUPS else ranges
    placed = vals.join(lookup, keys).withColumn("_b", guess)
    placed = placed.withColumn(
        "_b", F.when((F.col("_v") < lo_of(F.col("_b"))) & (F.col("_b") > 1), F.col("_b") - 1)
        .when((F.col("_v") >= hi_of(F.col("_b"))) & (F.col("_b") < bins), F.col("_b") + 1)
        .otherwise(F.col("_b")))
    counts = placed.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.withColumn("_b", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    out = (grid.join(counts, [*keys, "_b"], "left")
           .select(*keys, F.col("_b").cast("int").alias("bin"),
                   lo_of(F.col("_b")).alias("lo"), hi_of(F.col("_b")).alias("hi"),
                   F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))
    return out.drop("_all_rows")
