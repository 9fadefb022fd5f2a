"""Shop reports on buyers over time and on payments against charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import month_start, to_double
from ledgerlens.plans.shop import clean_orders


def cohort_value(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Buyers of each first-purchase month: who came back, and what they spent, month by month.

    Clean orders of known customers count. Months without orders are filled
    in up to the latest purchase month. From one row per buyer and month on,
    everything is bounded by the number of months.
    """
    paid = payments.dropDuplicates().groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    monthly = (clean_orders(orders).join(customers.select("customer_id", "customer_unique_id"), "customer_id")
               .join(paid, "order_id", "left")
               .groupBy("customer_unique_id", month_start("order_purchase_timestamp").alias("month"))
               .agg(F.sum(F.coalesce("paid", F.lit(0))).alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    cells = (monthly.withColumn("cohort_month", first)
             .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
             .agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue"), F.max("month").alias("month")))
    by_month = F.map_from_entries(F.collect_list(F.struct("months_since", F.struct("active", "revenue"))))
    cohorts = (cells.groupBy("cohort_month").agg(by_month.alias("seen"), F.max("month").alias("last"))
               .withColumn("last", F.max("last").over(Window.partitionBy(F.lit(0)))))
    filled = (cohorts.withColumn("months_since", F.explode(F.sequence(
        F.lit(0), F.months_between("last", "cohort_month").cast("int"))))
        .withColumn("cell", F.try_element_at("seen", "months_since"))
        .withColumn("revenue", F.coalesce("cell.revenue", F.lit(0)))
        .withColumn("cohort_size", F.try_element_at("seen", F.lit(0))["active"]))
    so_far = F.sum("revenue").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return filled.select(
        "cohort_month", "months_since", "cohort_size",
        F.coalesce("cell.active", F.lit(0)).alias("active_buyers"), to_double("revenue").alias("revenue"),
        (to_double(so_far) / F.col("cohort_size")).alias("value_per_buyer"))


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Charged and paid amounts of every order found in any of the tables, and how they compare.

    The three tables are stacked and grouped once, so items and payments
    never multiply each other. Payment rows of one order and sequence number
    are copies and count once.
    """
    charged = items.select("order_id", (F.col("price") + F.col("freight_value")).alias("charged"),
                           F.lit(1).alias("item"))
    paid = (payments.dropDuplicates(["order_id", "payment_sequential"])
            .select("order_id", F.col("payment_value").alias("paid"), F.lit(1).alias("payment")))
    rows = (orders.select("order_id", "order_status", F.lit(1).alias("known"))
            .unionByName(charged, allowMissingColumns=True).unionByName(paid, allowMissingColumns=True))
    totals = rows.groupBy("order_id").agg(
        F.max("order_status").alias("order_status"), *[F.count(c).alias(c) for c in ("known", "item", "payment")],
        *[F.coalesce(F.sum(c), F.lit(0)).alias(f"{c}_total") for c in ("charged", "paid")])
    difference = F.col("paid_total") - F.col("charged_total")
    result = (F.when(F.col("known") == 0, "unknown order").when(F.col("item") == 0, "no items")
              .when(F.col("payment") == 0, "no payment").when(difference < 0, "underpaid")
              .when(difference > 0, "overpaid").otherwise("matched"))
    return totals.select("order_id", "order_status", to_double("charged_total").alias("items_total"),
                         to_double("paid_total").alias("paid_total"), to_double(difference).alias("difference"),
                         result.alias("result"))
