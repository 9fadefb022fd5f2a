"""Orders waiting for delivery, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def open_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchased, delivered and open orders of every customer state and day, without gaps.

    An order opens on its day of purchase and closes on that of its delivery.
    Both are counted per state and day before anything else, and the balance
    runs over those counts. So no order is compared with the days it was open.
    Orders that were cancelled, lack the delivery time of a delivered one or
    were delivered before the purchase are left out.
    """
    bought, arrived = "order_purchase_timestamp", "order_delivered_customer_date"
    unknown = (F.col("order_status") == "delivered") & F.col(arrived).isNull()
    real = orders.where(~F.coalesce(F.col("order_status").isin("canceled", "unavailable"), F.lit(False))
                        & ~F.coalesce(unknown, F.lit(False))
                        & (F.col(arrived).isNull() | (F.col(arrived) >= F.col(bought))))
    states = customers.select("customer_id", "customer_state").dropDuplicates(["customer_id"])
    moves = F.array(*[F.struct(F.to_date(at).alias("day"), F.lit(opened).alias("purchased"), F.lit(closed).alias("delivered"))
                      for at, opened, closed in ((bought, 1, 0), (arrived, 0, 1))])
    count = [F.sum(c).cast("long").alias(c) for c in ("purchased", "delivered")]
    daily = (real.join(states, "customer_id", "left").select("customer_state", F.explode(moves).alias("m"))
             .where("m.day is not null").select("customer_state", "m.*").groupBy("customer_state", "day").agg(*count))
    spans = daily.groupBy("customer_state").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    spans = spans.withColumn("last", F.max("last").over(Window.partitionBy(F.lit(0))))
    nothing = spans.select("customer_state", F.explode(F.sequence("first", "last")).alias("day"),
                           *[F.lit(0).cast("long").alias(c) for c in ("purchased", "delivered")])
    balance = F.sum(F.col("purchased") - F.col("delivered")).over(Window.partitionBy("customer_state").orderBy("day"))
    return (daily.unionByName(nothing).groupBy("customer_state", "day").agg(*count)
            .withColumn("open_orders", balance))
