"""Different buyers in any period, from one small stored summary per day.

A summary holds the day's number of orders and a sketch of its buyers.
Sketches can be united without counting anyone twice, so any period is
answered from the summaries of its days. Summaries are only ever added. If a
day is stored again, its latest summary counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import month_start

#: 2^14 registers: the usual error is 0.8 percent, and a sketch takes 16 KB at most.
LOG_REGISTERS = 14


def daily_summaries(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and a sketch of the buyers (persons) per purchase day. Orders of unknown customers are left out."""
    known = customers.select("customer_id", "customer_unique_id").dropDuplicates(["customer_id"])
    return (orders.join(known, "customer_id").groupBy(F.to_date("order_purchase_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("customer_unique_id", F.lit(LOG_REGISTERS)).alias("buyers")))


def period_buyers(summaries: DataFrame) -> DataFrame:
    """Orders and estimated buyers of every period of whole months, from ``daily_summaries``.

    ``summaries`` may hold several of one day; the one with the highest
    ``version`` counts. For each first month, a running union takes in one
    month after the other, so every period costs one union.
    """
    latest = summaries.groupBy("day").agg(F.max_by(F.struct("orders", "buyers"), "version").alias("x"))
    monthly = latest.groupBy(month_start("day").alias("last_month")).agg(
        F.sum("x.orders").alias("orders"), F.hll_union_agg("x.buyers").alias("buyers"))
    firsts = F.collect_list("last_month").over(Window.orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0))
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    return (monthly.withColumn("firsts", firsts).select(F.explode("firsts").alias("first_month"), "last_month", "orders", "buyers")
            .select("first_month", "last_month", F.sum("orders").over(so_far).alias("orders"),
                    F.hll_sketch_estimate(F.hll_union_agg("buyers").over(so_far)).alias("buyers")))
