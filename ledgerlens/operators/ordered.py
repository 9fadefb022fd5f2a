"""Order-dependent computations without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task. That is fine over a few dozen months or seasons, but not over customers
or employees. The helpers here range-partition the rows on the sort key
instead:

1. ``repartitionByRange`` splits the key space into ordered buckets (Spark
   samples the key to choose the boundaries); each bucket is one partition.
2. A per-bucket total gives one row per bucket; a running sum over those few
   rows yields each bucket's offset. Only this bucket table, whose size is
   bounded by the bucket count, is broadcast.
3. A window partitioned by bucket computes the local running value, and the
   offset makes it global.

The bucketed rows are checkpointed to the session's checkpoint folder before
they are read twice (for the bucket totals and for the rows themselves).
Range boundaries come from a sample, and a shuffle's read order is not
fixed, so two separate computations could draw different boundaries; reading
one materialised copy keeps totals and rows consistent, and also cuts the
lineage for recovery.

The result equals the native global window. Buckets only balance the work,
and any boundaries give the same answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.aggregates import grand_total
from ledgerlens.session import checkpoint_root

_BUCKET = "_range_bucket"
_OFFSET = "_range_offset"


def prefix_sum(df: DataFrame, order: Sequence[Column], value: Column,
               out: str, num_buckets: int | None = None) -> DataFrame:
    """Append ``out``: the running sum of ``value`` over all rows up to and
    including this one, in ``order``.

    ``order`` should identify rows uniquely; rows that tie on every sort key
    get positions in an unspecified order among themselves. ``num_buckets``
    fixes the number of ranges; by default it follows
    ``spark.sql.shuffle.partitions``, merged by AQE where ranges are small.
    """
    checkpoint_root(df.sparkSession)
    # Without an explicit count, AQE may merge adjacent small ranges, which
    # keeps them contiguous and in order; the checkpoint then fixes the ids.
    ranged = (df.repartitionByRange(num_buckets, *order) if num_buckets
              else df.repartitionByRange(*order))
    bucketed = (ranged
                .withColumn(_BUCKET, F.spark_partition_id())
                .withColumn("_range_value", value)
                .checkpoint())
    per_bucket = bucketed.groupBy(_BUCKET).agg(F.sum("_range_value").alias("_bucket_sum"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        _BUCKET,
        F.coalesce(F.sum("_bucket_sum").over(before),
                   F.lit(0).cast(per_bucket.schema["_bucket_sum"].dataType)).alias(_OFFSET),
    )
    local = (Window.partitionBy(_BUCKET).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (bucketed.join(F.broadcast(offsets), _BUCKET)
            .withColumn(out, F.col(_OFFSET) + F.sum("_range_value").over(local))
            .drop(_BUCKET, _OFFSET, "_range_value"))


def global_row_number(df: DataFrame, order: Sequence[Column], out: str,
                      num_buckets: int | None = None) -> DataFrame:
    """Append ``out``: the 1-based position of each row in ``order``."""
    return prefix_sum(df, order, F.lit(1).cast("long"), out, num_buckets)


def ntile_of_position(position: Column, total: Column, n: int) -> Column:
    """Tile 1..n of a 1-based position among ``total`` rows, as ``NTILE(n)``.

    With q = total div n and m = total mod n, the first m tiles hold q + 1
    rows and the rest q rows.
    """
    q = F.floor(total / n).cast("long")
    m = total - q * n
    big = m * (q + 1)
    head = F.floor((position - 1) / (q + 1)) + 1
    # Only reached when q > 0; the guard keeps ANSI mode from seeing a
    # division by zero when there are fewer rows than tiles.
    tail = m + F.floor((position - 1 - big) / F.nullif(q, F.lit(0))) + 1
    return F.when(position <= big, head).otherwise(tail).cast("int")


def global_ntile(df: DataFrame, order: Sequence[Column], n: int, out: str,
                 num_buckets: int | None = None) -> DataFrame:
    """Append ``out``: equal-count tile 1..n of each row in ``order``."""
    total = grand_total(df, F.count(F.lit(1)))
    numbered = global_row_number(df, order, "_row_position", num_buckets)
    return (numbered.withColumn(out, ntile_of_position(F.col("_row_position"), total, n))
            .drop("_row_position"))


# Largest number of (group, prob, side) lookups broadcast by exact_quantiles.
MAX_BROADCAST_LOOKUPS = 200_000


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    group: Sequence[str] = (), num_buckets: int | None = None) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per group.

    The quantile p sits at 1-based position ``1 + p (N - 1)`` of the sorted
    non-NULL values; the two values around it are interpolated. Values are
    first reduced to (group, value, count), the cumulative count is computed
    with ``prefix_sum`` and materialised once, and the wanted positions (two
    per group and prob, a small table) are looked up with one equi-join on
    the group. No task holds a whole group.

    Returns one row per group with columns ``q0, q1, ...`` (one per prob),
    exact decimals when ``value`` is decimal or integral. The table of wanted
    positions has 2 x len(probs) rows per group and is counted first. Up to
    ``MAX_BROADCAST_LOOKUPS`` it is broadcast, so the cumulative counts of a
    large group stay spread over many tasks; beyond that both sides are
    shuffled on the group. The results are the same. A NULL group is a group.
    """
    g = list(group) or ["_all_rows"]
    if not group:
        df = df.withColumn("_all_rows", F.lit(0))
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*g, value).agg(F.count(F.lit(1)).alias("_cnt")))
    cum = prefix_sum(counts, [F.col(c) for c in g] + [F.col(value)],
                     F.col("_cnt"), "_cum", num_buckets).checkpoint()
    # A group's offset in the global order is what precedes its first value.
    sizes = cum.groupBy(*g).agg(F.sum("_cnt").alias("_n"), F.min(F.col("_cum") - F.col("_cnt")).alias("_start"))
    prob_rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("_qi"), F.lit(str(p)).cast("decimal(10,6)").alias("_p"))
        for i, p in enumerate(probs)]))
    targets = (sizes.select(*g, "_n", "_start", prob_rows.alias("_pq"))
               .select(*g, "_n", "_start", "_pq._qi", "_pq._p")
               .withColumn("_pos", F.lit(1) + F.col("_p") * (F.col("_n") - 1))
               .withColumn("_lo", F.floor("_pos").cast("long"))
               .withColumn("_hi", F.ceil("_pos").cast("long"))
               .withColumn("_frac", F.col("_pos") - F.col("_lo")))
    sides = targets.select(*g, "_qi", "_frac", "_start", F.explode(F.array(
        F.struct(F.lit(True).alias("_is_lo"), F.col("_lo").alias("_rank")),
        F.struct(F.lit(False).alias("_is_lo"), F.col("_hi").alias("_rank")))).alias("_s"))
    sides = sides.select(*g, "_qi", "_frac", "_start", "_s._is_lo", "_s._rank")
    if sizes.count() * len(probs) * 2 <= MAX_BROADCAST_LOOKUPS:
        sides = F.broadcast(sides)
    # Rank r falls in the distinct value whose cumulative count range
    # (cum - cnt, cum] within the group contains it. The cumulative side is
    # renamed so the self-derived join is unambiguous.
    cum_r = cum.select(*[F.col(c).alias(f"_g_{c}") for c in g],
                       F.col(value).alias("_v"), "_cnt", "_cum")
    on = None
    for c in g:
        cond = F.col(c).eqNullSafe(F.col(f"_g_{c}"))
        on = cond if on is None else on & cond
    rel = F.col("_cum") - F.col("_start")
    within = (rel - F.col("_cnt") < F.col("_rank")) & (F.col("_rank") <= rel)
    picked = (sides.join(cum_r, on & within)
              .groupBy(*g, "_qi", "_frac")
              .agg(F.max(F.when(F.col("_is_lo"), F.col("_v"))).alias("_vlo"),
                   F.max(F.when(~F.col("_is_lo"), F.col("_v"))).alias("_vhi")))
    joined = picked.withColumn("_q", F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo")))
    wide = joined.groupBy(*g).pivot("_qi", list(range(len(probs)))).agg(F.first("_q"))
    for i in range(len(probs)):
        wide = wide.withColumnRenamed(str(i), f"q{i}")
    return wide.drop("_all_rows")
