"""Retail reports on whole orders and whole customers.

Money stays exact until the output. Row and order counts are taken before any
join, so no join multiplies them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import to_double
from ledgerlens.operators.aggregates import grand_total
from ledgerlens.plans.retail import WHITESPACE, strict_date


def basket_size(lines: DataFrame) -> DataFrame:
    """Mean lines, distinct products and sales per order, for each segment and market.

    Every order weighs the same. One that spans several pairs counts in each
    of them with the lines it has there.
    """
    orders = lines.groupBy("segment", "market", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("product_id").alias("products"),
        F.sum("sales").alias("sales"))
    n = F.count(F.lit(1))
    return orders.groupBy("segment", "market").agg(
        n.alias("orders"), F.avg("lines").alias("avg_lines"), F.avg("products").alias("avg_products"),
        (to_double(F.sum("sales")) / n).alias("avg_sales"))


def bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products found in one order, with how much more often than chance (lift).

    Orders are short lists, so pairing them is a plain join on the order. The
    per-product counts have one row per catalogue entry.
    """
    held = lines.select("order_id", "product_id").distinct()
    pairs = (held.withColumnRenamed("product_id", "product_a")
             .join(held.withColumnRenamed("product_id", "product_b"), "order_id")
             .where("product_a < product_b").groupBy("product_a", "product_b")
             .agg(F.count(F.lit(1)).alias("orders_together")))
    sold = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    every = to_double(grand_total(lines, F.count_distinct("order_id")))
    return (pairs.join(sold.toDF("product_a", "orders_a"), "product_a")
            .join(sold.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (to_double("orders_together") * every / (to_double("orders_a") * to_double("orders_b")))
                    .alias("lift")))


def customer_master(lines: DataFrame) -> DataFrame:
    """One settled record per customer: usual name, latest location, order dates, lifetime sales.

    Lines with one ``row_id`` are copies and count once. The usual name is the
    one on most lines, the first in order among equals; surrounding white
    space doesn't make another name. The location comes whole from the latest
    line. An order date that doesn't parse stops the job.
    """
    once = lines.dropDuplicates(["row_id"]).withColumn("order_date", strict_date("order_date"))
    place = ["market", "region", "country", "state", "city"]
    latest = F.max_by(F.struct(*place), F.struct("order_date", "row_id"))
    facts = once.groupBy("customer_id").agg(
        latest.alias("place"), F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"), F.count_distinct("order_id").alias("orders"),
        to_double(F.sum("sales")).alias("total_sales"))
    name = F.nullif(F.btrim("customer_name", F.lit(WHITESPACE)), F.lit(""))
    names = (once.groupBy("customer_id", name.alias("name")).agg(F.count(F.lit(1)).alias("n"))
             .where("name is not null").groupBy("customer_id")
             .agg(F.min(F.struct(-F.col("n"), "name"))["name"].alias("customer_name"),
                  F.count(F.lit(1)).alias("name_variants")))
    return (facts.join(names, "customer_id", "left")
            .select("customer_id", "customer_name", F.coalesce("name_variants", F.lit(0)).alias("name_variants"),
                    "place.*", "first_order_date", "last_order_date", "orders", "total_sales"))
