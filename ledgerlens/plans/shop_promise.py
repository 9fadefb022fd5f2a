"""How many days of delivery to promise a buyer at purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import days_trunc

#: What is known at purchase, from the coarsest to the finest grouping.
LEVELS = [[], ["customer_state"], ["customer_state", "weight"], ["customer_state", "weight", "month"]]


def _known_at_purchase(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order: its days of delivery, the buyer's state, a weight class and the month of purchase."""
    grams = (items.select("order_id", "order_item_id", "product_id").dropDuplicates(["order_id", "order_item_id"])
             .join(products.select("product_id", "product_weight_g").dropDuplicates(["product_id"]), "product_id", "left")
             .groupBy("order_id").agg(F.sum("product_weight_g").alias("grams")))
    states = customers.select("customer_id", "customer_state").dropDuplicates(["customer_id"])
    weight = F.when(F.col("grams") < 1_000, "light").when(F.col("grams") < 10_000, "medium").when(
        F.col("grams").isNotNull(), "heavy").otherwise("unknown")
    return (orders.join(states, "customer_id", "left").join(grams, "order_id", "left").select(
        "order_id",
        days_trunc("order_purchase_timestamp", "order_delivered_customer_date").cast("int").alias("delivery_days"),
        F.coalesce("customer_state", F.lit("")).alias("customer_state"), weight.alias("weight"),
        F.month("order_purchase_timestamp").alias("month")))


def delivery_promise(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame,
                     chance: float = 0.9, folds: int = 5, trust: int = 300) -> DataFrame:
    """Days within which each of the clean ``orders`` arrives with the given chance, and whether it did.

    Orders are split into ``folds`` by a hash of their id, and each is judged
    by the others' deliveries only. Deliveries are counted per day for the
    whole shop, for the buyer's state, and for finer groups (``LEVELS``). A
    group's distribution is its own counts plus ``trust`` orders spread like
    those of the next coarser group, so small groups promise what larger ones
    do. The promise is the first day by which that distribution reaches
    ``chance``.

    All learning runs on counts per group and day, whose number doesn't grow
    with the orders. Orders of one fold only, as when there is just one order,
    have nothing to learn from; their promise and ``kept`` are NULL.
    """
    known = _known_at_purchase(orders, customers, items, products).withColumn(
        "fold", F.pmod(F.xxhash64("order_id"), F.lit(folds)).cast("int"))
    finest = LEVELS[-1]
    counts = known.groupBy("fold", *finest, "delivery_days").agg(F.count(F.lit(1)).alias("n"))
    # Each order teaches the other folds.
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("fold"))
    learned = (counts.withColumn("fold", F.explode(others)).groupBy("fold", *finest, "delivery_days")
               .agg(F.sum("n").alias("n")))
    days = learned.groupBy("fold").agg(F.sort_array(F.collect_set("delivery_days")).alias("days"))
    grid = known.select("fold", *finest).distinct().join(days, "fold").select(
        "fold", *finest, F.explode("days").alias("delivery_days"))
    reached = None
    for level in LEVELS:
        keys = ["fold", *level]
        here = learned.groupBy(*keys, "delivery_days").agg(F.sum("n").alias("_n"))
        grid = grid.join(here, [*keys, "delivery_days"], "left").fillna(0, ["_n"])
        group = Window.partitionBy("fold", *finest)
        so_far, total = F.sum("_n").over(group.orderBy("delivery_days")), F.sum("_n").over(group)
        share = so_far / total if reached is None else (so_far + trust * F.col("_share")) / (total + trust)
        grid = grid.withColumn("_next", share).drop("_n", "_share").withColumnRenamed("_next", "_share")
        reached = F.col("_share") >= chance - 1e-12
    promises = grid.where(reached).groupBy("fold", *finest).agg(F.min("delivery_days").alias("promise_days"))
    return known.join(promises, ["fold", *finest], "left").select(
        "order_id", "delivery_days", "promise_days", (F.col("delivery_days") <= F.col("promise_days")).alias("kept"))
