"""Rules that rows of the shop's tables must keep, and the rows that break them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _unknown(table: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """Add ``unknown_<key>``: whether ``known`` lacks the row's ``key``. Ids in ``known`` are counted once."""
    ids = known.select(key).distinct().withColumn("_known", F.lit(True))
    return table.join(ids, key, "left").withColumn(f"unknown_{key}", F.col("_known").isNull()).drop("_known")


def faulty_rows(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame,
                products: DataFrame) -> dict[str, tuple[list[str], DataFrame]]:
    """For each checked table, the names of its rules and its faulty rows, once per broken ``rule``."""
    arrived = F.col("order_delivered_customer_date")
    copy = F.row_number().over(Window.partitionBy("order_id", "payment_sequential").orderBy(F.lit(0)))
    checks: dict[str, tuple[DataFrame, dict[str, Column]]] = {
        "shop_orders": (_unknown(orders, "customer_id", customers), {
            "unknown customer": F.col("unknown_customer_id"),
            "no delivery time": (F.col("order_status") == "delivered") & arrived.isNull(),
            "delivered before purchase": arrived < F.col("order_purchase_timestamp")}),
        "shop_order_items": (_unknown(_unknown(items, "order_id", orders), "product_id", products), {
            "item of unknown order": F.col("unknown_order_id"), "item of unknown product": F.col("unknown_product_id")}),
        "shop_payments": (_unknown(payments, "order_id", orders).withColumn("copy", copy), {
            "payment of unknown order": F.col("unknown_order_id"), "repeated payment": F.col("copy") > 1}),
        "shop_products": (products, {"no category": F.col("product_category_name").isNull()}),
    }
    given = {"shop_orders": orders, "shop_order_items": items, "shop_payments": payments, "shop_products": products}
    out = {}
    for name, (table, rules) in checks.items():
        broken = F.array_compact(F.array(*[F.when(fails, F.lit(rule)) for rule, fails in rules.items()]))
        out[name] = (list(rules), table.select(F.explode(broken).alias("rule"), *given[name].columns))
    return out
