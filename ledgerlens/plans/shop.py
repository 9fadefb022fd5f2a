"""Online shop reports: order cleaning, the wide order table and its reports.

The wide table joins clean orders to their customer, every payment row and
every item row of the order, and each item to its product. Payments and
items both join on ``order_id``, so an order with p payments and i items
yields max(p,1) x max(i,1) rows. The reports count at that grain on
purpose, so they agree with the published wide table: payment sums are
inflated by the item count and price sums by the payment count. They are not
true revenue.

The reports never build that product. ``order_facts`` first reduces
payments and items to per-order counts and sums (partial aggregation on the
map side), then joins one row per order, so every join is one-to-one on
``order_id`` and no order's payments are paired with its items. A wide-row
sum is then a weighted sum: each payment row stands for max(i,1) wide rows
and each item row for max(p,1). Only ``build_master``, which publishes the
wide table itself, performs the fan-out.

Customers and products are looked up by their unique ids (each table holds
one row per id, as its export promises).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import (
    days_floor,
    days_trunc,
    month_name,
    month_start,
    round_exact,
    round_ratio,
    to_double,
)
from ledgerlens.operators.aggregates import (
    grand_total,
    share_of_total,
    sort_small,
    top_k,
    total_of_groups,
    value_counts,
)
from ledgerlens.operators.binning import case_bands
from ledgerlens.operators.ordered import prefix_sum
from ledgerlens.session import checkpoint_root

ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
]
CUSTOMER_COLUMNS = ["customer_unique_id", "customer_zip_code_prefix", "customer_city",
                    "customer_state"]
PAYMENT_COLUMNS = ["payment_sequential", "payment_type", "payment_installments",
                   "payment_value"]
ITEM_COLUMNS = ["order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
                "freight_value"]


def _purchase() -> Column:
    return F.col("order_purchase_timestamp")


def _purchase_month() -> Column:
    return month_start(_purchase())


# ------------------------------------------------------------- cleaning

def status_counts(orders: DataFrame) -> DataFrame:
    """Orders per status as stored, before any cleaning, with shares."""
    return value_counts(orders, "order_status")


def clean_orders(orders: DataFrame) -> DataFrame:
    """Delivered orders with every one of their eight fields filled."""
    filled = F.lit(True)
    for c in ORDER_COLUMNS:
        filled = filled & F.col(c).isNotNull()
    return orders.where((F.col("order_status") == "delivered") & filled).select(*ORDER_COLUMNS)


def build_master(orders: DataFrame, customers: DataFrame, payments: DataFrame,
                 items: DataFrame, products: DataFrame) -> DataFrame:
    """The wide order table: clean orders x customer x payments x items x product.

    Left joins throughout; unmatched sides give NULLs and NULL keys never
    match. A missing or NULL category becomes 'Unknown'; the other product
    columns are dropped.
    """
    clean = clean_orders(orders)
    with_customer = clean.join(customers.select("customer_id", *CUSTOMER_COLUMNS),
                               "customer_id", "left")
    categorised = (items.select(*(["order_id"] + ITEM_COLUMNS))
                   .join(products.select("product_id", "product_category_name"),
                         "product_id", "left"))
    wide = (with_customer
            .join(payments.select("order_id", *PAYMENT_COLUMNS), "order_id", "left")
            .join(categorised, "order_id", "left"))
    return wide.select(
        *ORDER_COLUMNS, *CUSTOMER_COLUMNS, *PAYMENT_COLUMNS, *ITEM_COLUMNS,
        F.coalesce(F.col("product_category_name"), F.lit("Unknown")).alias("product_category_name"))


# ------------------------------------------------------------- facts

@dataclass(frozen=True)
class ShopFacts:
    """Per-order aggregates that stand in for the wide table.

    ``orders``: one row per clean order with its customer columns and
        ``pay_rows`` = max(p,1), ``item_rows`` = max(i,1),
        ``wide_rows`` = their product, ``pv_total`` = sum of payment_value
        over the order's wide rows (NULL when it has no value) and
        ``pv_rows`` = wide rows that carry a payment value.
    ``categories``: one row per (clean order, category) with
        ``item_mult`` (item rows of that category, 1 for an order without
        items, which the wide table labels 'Unknown'), ``price_total``,
        ``price_rows`` and ``pv_total`` over those wide rows.
    ``payment_types``: one row per (clean order, payment type) with the
        wide ``rows`` and ``revenue`` of that type.
    """

    orders: DataFrame
    categories: DataFrame
    payment_types: DataFrame


def order_facts(orders: DataFrame, customers: DataFrame, payments: DataFrame,
                items: DataFrame, products: DataFrame) -> ShopFacts:
    """Build the per-order aggregates from the raw shop tables."""
    clean = clean_orders(orders)
    # Ids are unique in both lookups. Stating it for customers lets the
    # optimizer drop that lookup where no column of it is used. Products are
    # joined as they are: Spark splits a hot product only in a plain join.
    people = customers.select("customer_id", *CUSTOMER_COLUMNS).dropDuplicates(["customer_id"])
    catalogue = products.select("product_id", "product_category_name")
    with_customer = clean.join(people, "customer_id", "left")
    pay = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_pay"), F.sum("payment_value").alias("pv_sum"),
        F.count("payment_value").alias("pv_count"))
    itm = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_items"))
    base = (with_customer.join(pay, "order_id", "left").join(itm, "order_id", "left")
            .withColumn("pay_rows", F.greatest(F.coalesce("n_pay", F.lit(0)), F.lit(1)))
            .withColumn("item_rows", F.greatest(F.coalesce("n_items", F.lit(0)), F.lit(1))))
    facts = base.withColumns({
        "wide_rows": F.col("pay_rows") * F.col("item_rows"),
        "pv_total": F.col("pv_sum") * F.col("item_rows"),
        "pv_rows": F.coalesce(F.col("pv_count"), F.lit(0)) * F.col("item_rows"),
    })
    categorised = (items.select("order_id", "product_id", "price")
                   .join(catalogue, "product_id", "left")
                   .groupBy("order_id", F.coalesce("product_category_name", F.lit("Unknown"))
                            .alias("product_category_name"))
                   .agg(F.count(F.lit(1)).alias("n_cat"), F.sum("price").alias("price_sum"),
                        F.count("price").alias("price_count")))
    per_category = (facts.select("order_id", "pay_rows", "pv_sum")
                    .join(categorised, "order_id", "left")
                    .select("order_id",
                            F.coalesce("product_category_name", F.lit("Unknown"))
                            .alias("product_category_name"),
                            F.coalesce("n_cat", F.lit(1)).alias("item_mult"),
                            (F.col("price_sum") * F.col("pay_rows")).alias("price_total"),
                            (F.coalesce("price_count", F.lit(0)) * F.col("pay_rows"))
                            .alias("price_rows"),
                            (F.col("pv_sum") * F.coalesce("n_cat", F.lit(1))).alias("pv_total")))
    typed = payments.groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("payment_value").alias("s"))
    per_type = (facts.select("order_id", "item_rows").join(typed, "order_id")
                .select("order_id", "payment_type",
                        (F.col("n") * F.col("item_rows")).alias("rows"),
                        (F.col("s") * F.col("item_rows")).alias("revenue")))
    return ShopFacts(facts, per_category, per_type)


# ----------------------------------------------------------- headline

def kpis(facts: ShopFacts) -> DataFrame:
    """Distinct orders, payment revenue over wide rows, and the mean payment row."""
    agg = facts.orders.agg(F.count_distinct("order_id").alias("total_orders"),
                           F.sum("pv_total").alias("s"), F.sum("pv_rows").alias("n"))
    return agg.select("total_orders",
                      round_exact(F.coalesce(F.col("s"), F.lit(0))).alias("total_revenue"),
                      round_ratio("s", "n", factor=1).alias("avg_order_value"))


def monthly_revenue(facts: ShopFacts) -> DataFrame:
    """Per purchase month: orders, payment revenue and revenue per order."""
    paid = facts.orders.where(F.col("pv_rows") > 0)
    agg = paid.groupBy(_purchase_month().alias("month")).agg(
        F.count_distinct("order_id").alias("total_orders"), F.sum("pv_total").alias("s"))
    return agg.transform(sort_small, "month").select(
        "month", "total_orders", to_double("s").alias("total_revenue"),
        round_ratio("s", "total_orders", factor=1).alias("avg_order_value"))


def monthly_orders(facts: ShopFacts) -> DataFrame:
    """Distinct orders per purchase month, paid or not."""
    return (facts.orders.groupBy(_purchase_month().alias("month"))
            .agg(F.count_distinct("order_id").alias("order_count")).transform(sort_small, "month"))


def seasonality(facts: ShopFacts) -> DataFrame:
    """Payment revenue per month of the year, all years pooled."""
    agg = facts.orders.groupBy(F.month(_purchase()).alias("month_num")).agg(
        F.sum("pv_total").alias("s"))
    month = month_name(F.make_date(F.lit(2000), F.col("month_num"), F.lit(1)))
    return agg.transform(sort_small, "month_num").select(
        "month_num", month.alias("month"),
        round_exact(F.coalesce(F.col("s"), F.lit(0))).alias("revenue"))


# ------------------------------------------------------------ customers

def _person_totals(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("pv_total").alias("s"))


def top_customers(facts: ShopFacts, k: int = 10) -> DataFrame:
    """The k persons with the largest payment total over paid rows."""
    totals = _person_totals(facts.orders.where(F.col("pv_rows") > 0))
    order = [F.col("s").desc(), F.col("customer_unique_id").asc_nulls_first()]
    return top_k(totals, order, k).select(
        "customer_unique_id", F.col("orders").alias("total_orders"),
        to_double("s").alias("total_spent"),
        round_ratio("s", "orders", factor=1).alias("avg_order_value"))


def customer_concentration(facts: ShopFacts, k: int = 10) -> DataFrame:
    """The k persons with the most payment revenue and their joint share."""
    named = facts.orders.where(F.col("customer_unique_id").isNotNull())
    totals = named.groupBy("customer_unique_id").agg(
        F.coalesce(F.sum("pv_total"), F.lit(0)).alias("s"))
    top = top_k(totals, [F.col("s").desc(), F.col("customer_unique_id")], k)
    everything = grand_total(facts.orders, F.sum("pv_total"))
    # At most k rows, so a window over them is tiny.
    top = top.withColumn("top_total", F.sum("s").over(Window.partitionBy()))
    return top.select("customer_unique_id", round_exact("s").alias("revenue"),
                      to_double("top_total").alias("top_total"),
                      round_ratio("top_total", everything).alias("top_share_pct"))


def _customer_type(order_count: Column) -> Column:
    return case_bands([(order_count == 1, "New")], "Repeat")


def repeat_vs_new(facts: ShopFacts) -> DataFrame:
    """Persons with exactly one order ('New') against the rest ('Repeat')."""
    people = _person_totals(facts.orders).withColumn("customer_type",
                                                     _customer_type(F.col("orders")))
    counts = people.groupBy("customer_type").agg(F.count(F.lit(1)).alias("total_customers"))
    return share_of_total(counts, "total_customers", "percentage",
                          total=total_of_groups("total_customers")
                          ).transform(sort_small, "customer_type")


def repeat_revenue(facts: ShopFacts) -> DataFrame:
    """Revenue of one-time against repeat buyers, and revenue per buyer."""
    people = (_person_totals(facts.orders)
              .withColumn("s", F.coalesce(F.col("s"), F.lit(0)))
              .withColumn("customer_type", _customer_type(F.col("orders"))))
    agg = people.groupBy("customer_type").agg(F.count(F.lit(1)).alias("customers"),
                                              F.sum("s").alias("r"))
    return agg.transform(sort_small, "customer_type").select(
        "customer_type", "customers", to_double("r").alias("revenue"),
        round_ratio("r", "customers", factor=1).alias("revenue_per_customer"))


def pareto(facts: ShopFacts) -> DataFrame:
    """Every person's revenue with the running share of all revenue.

    The share of a person with revenue v is the revenue of everyone with at
    least v over the total; equal revenues share one value. The running sum
    runs over the distinct revenue values with ``prefix_sum``, which
    range-partitions them instead of sorting every customer in one task.
    """
    # One row per person, read three times below (running sums, the join
    # back and the grand total): materialised once.
    checkpoint_root(facts.orders.sparkSession)
    people = (facts.orders.groupBy("customer_unique_id")
              .agg(F.sum("pv_total").alias("revenue")).checkpoint())
    per_value = (people.where(F.col("revenue").isNotNull())
                 .groupBy("revenue").agg(F.sum("revenue").alias("_at_value")))
    running = prefix_sum(per_value, [F.col("revenue").desc()], F.col("_at_value"), "_cum")
    total = grand_total(people, F.sum("revenue"))
    joined = people.join(running.select("revenue", "_cum"), "revenue", "left")
    return (joined.orderBy(F.col("revenue").desc_nulls_first(),
                           F.col("customer_unique_id").asc_nulls_first())
            .select("customer_unique_id", to_double("revenue").alias("revenue"),
                    round_ratio("_cum", total).alias("cumulative_percentage")))


# ----------------------------------------------------- products, places

def category_performance(facts: ShopFacts) -> DataFrame:
    """Per category: distinct orders, summed item price (inflated by the
    payment count) and mean price per row."""
    agg = facts.categories.groupBy("product_category_name").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("price_total").alias("s"), F.sum("price_rows").alias("n"))
    return agg.transform(sort_small, F.col("s").desc_nulls_last(), "product_category_name").select(
        "product_category_name", "total_orders", to_double("s").alias("total_revenue"),
        round_ratio("s", "n", factor=1).alias("avg_price"))


def _top_revenue(rows: DataFrame, key: str, k: int) -> DataFrame:
    totals = rows.groupBy(key).agg(F.coalesce(F.sum("pv_total"), F.lit(0)).alias("s"))
    return top_k(totals, [F.col("s").desc(), F.col(key).asc_nulls_first()], k).select(
        key, round_exact("s").alias("revenue"))


def top_categories(facts: ShopFacts, k: int = 10) -> DataFrame:
    """The k categories with the most payment revenue."""
    return _top_revenue(facts.categories, "product_category_name", k)


def top_states(facts: ShopFacts, k: int = 10) -> DataFrame:
    """The k customer states with the most payment revenue."""
    return _top_revenue(facts.orders.where(F.col("customer_state").isNotNull()),
                        "customer_state", k)


# ------------------------------------------------------------- payments

def payment_distribution(facts: ShopFacts) -> DataFrame:
    """Wide rows per payment type (a payment counts once per item) and shares."""
    typed = facts.payment_types.where(F.col("payment_type").isNotNull())
    counts = typed.groupBy("payment_type").agg(F.sum("rows").alias("total_transactions"))
    return (share_of_total(counts, "total_transactions", "percentage",
                           total=total_of_groups("total_transactions"))
            .transform(sort_small, F.col("total_transactions").desc(), "payment_type"))


def payment_revenue(facts: ShopFacts) -> DataFrame:
    """Payment revenue per payment type, in type order."""
    return (facts.payment_types.where(F.col("payment_type").isNotNull())
            .groupBy("payment_type").agg(F.sum("revenue").alias("s"))
            .transform(sort_small, "payment_type")
            .select("payment_type", round_exact("s").alias("revenue")))


# ------------------------------------------------------------- delivery

def _delivered() -> Column:
    return F.col("order_delivered_customer_date")


def _estimate() -> Column:
    return F.col("order_estimated_delivery_date")


def delivery_status(facts: ShopFacts) -> DataFrame:
    """Delivered rows on time (at or before the estimate) against late ones."""
    rows = facts.orders.where(_delivered().isNotNull())
    status = case_bands([(_delivered() <= _estimate(), "On Time")], "Late")
    counts = rows.groupBy(status.alias("delivery_status")).agg(
        F.sum("wide_rows").alias("total_orders"))
    return share_of_total(counts, "total_orders", "percentage",
                          total=total_of_groups("total_orders")
                          ).transform(sort_small, "delivery_status")


def _avg_days(facts: ShopFacts, days: Column) -> DataFrame:
    rows = facts.orders.where(_delivered().isNotNull()).select(
        (days * F.col("wide_rows")).alias("d"), "wide_rows")
    return rows.agg(F.sum("d").alias("s"), F.sum("wide_rows").alias("n")).select(
        round_ratio("s", "n", factor=1).alias("avg_delivery_days"))


def avg_delivery_days(facts: ShopFacts) -> DataFrame:
    """Mean whole days from purchase to delivery over wide rows, truncated toward zero."""
    return _avg_days(facts, days_trunc(_purchase(), _delivered()))


def avg_delivery_days_floor(facts: ShopFacts) -> DataFrame:
    """Mean whole days from purchase to delivery over wide rows, rounded down."""
    return _avg_days(facts, days_floor(_purchase(), _delivered()))


def delivery_by_state(facts: ShopFacts) -> DataFrame:
    """Delivery punctuality per customer state, counted per order (not per wide row).

    For clean orders with a known state: delivered orders, the share that
    arrived at or before the estimate, and the mean whole days (truncated)
    from purchase to delivery. Largest states first.
    """
    rows = facts.orders.where(F.col("customer_state").isNotNull() & _delivered().isNotNull())
    agg = rows.groupBy("customer_state").agg(
        F.count_distinct("order_id").alias("delivered_orders"),
        F.count_if(_delivered() <= _estimate()).alias("_on_time"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(days_trunc(_purchase(), _delivered())).alias("_days"))
    return agg.transform(sort_small, F.col("delivered_orders").desc(), "customer_state").select(
        "customer_state", "delivered_orders",
        round_ratio("_on_time", "_rows").alias("on_time_pct"),
        round_ratio("_days", "_rows", factor=1).alias("avg_delivery_days"))


def category_delivery_delay(orders: DataFrame, items: DataFrame,
                            products: DataFrame) -> DataFrame:
    """Delivery speed per product category, counted per item of clean orders.

    items, mean whole days (truncated) from purchase to delivery, and the
    share of items delivered after the estimate. Items whose product is
    unknown or has no category count as 'Unknown'. Categories whose items
    wait longest come first.
    """
    clean = clean_orders(orders).select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date",
        "order_estimated_delivery_date")
    catalogue = products.select("product_id", "product_category_name")
    rows = (items.select("order_id", "product_id").join(clean, "order_id")
            .join(catalogue, "product_id", "left")
            .withColumn("product_category_name",
                        F.coalesce("product_category_name", F.lit("Unknown"))))
    agg = rows.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(days_trunc(_purchase(), _delivered())).alias("_days"),
        F.count_if(_delivered() > _estimate()).alias("_late"))
    out = (agg.withColumn("avg_delivery_days", round_ratio("_days", "items", factor=1))
           .withColumn("late_pct", round_ratio("_late", "items")))
    return out.transform(sort_small, F.col("avg_delivery_days").desc(),
                         "product_category_name").select(
        "product_category_name", "items", "avg_delivery_days", "late_pct")


def freight_share(orders: DataFrame, customers: DataFrame, items: DataFrame,
                  products: DataFrame) -> DataFrame:
    """Freight against item price per customer state and product category.

    Over the items of clean orders: items, summed price and freight, and
    freight as a percentage of price. Unknown states stay NULL; items
    without a known category count as 'Unknown'.
    """
    clean = clean_orders(orders).select("order_id", "customer_id")
    people = (customers.select("customer_id", "customer_state")
              .dropDuplicates(["customer_id"]))
    catalogue = products.select("product_id", "product_category_name")
    rows = (items.select("order_id", "product_id", "price", "freight_value")
            .join(clean, "order_id")
            .join(people, "customer_id", "left")
            .join(catalogue, "product_id", "left"))
    agg = rows.groupBy("customer_state", F.coalesce("product_category_name", F.lit("Unknown"))
                       .alias("product_category_name")).agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("_price"),
        F.sum("freight_value").alias("_freight"))
    return agg.transform(sort_small, F.col("customer_state").asc_nulls_last(),
                         "product_category_name").select(
        "customer_state", "product_category_name", "items",
        to_double("_price").alias("price"), to_double("_freight").alias("freight"),
        round_ratio("_freight", "_price").alias("freight_pct"))


def seller_performance(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller, over the items of clean orders: items, orders, item
    revenue (each item's price once, not the wide-table inflation), freight,
    and the share of items handed to the carrier after the seller's shipping
    limit. One row per seller, largest revenue first.
    """
    clean = clean_orders(orders).select("order_id", "order_delivered_carrier_date")
    sold = items.select("order_id", "seller_id", "price", "freight_value",
                        "shipping_limit_date").join(clean, "order_id")
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    agg = sold.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("order_id").alias("orders"),
        F.sum("price").alias("_revenue"), F.sum("freight_value").alias("_freight"),
        F.count_if(late).alias("_late"))
    return agg.orderBy(F.col("_revenue").desc(), F.col("seller_id").asc_nulls_first()).select(
        "seller_id", "items", "orders", to_double("_revenue").alias("revenue"),
        to_double("_freight").alias("freight"),
        round_ratio("_late", "items").alias("late_shipment_pct"))


def late_orders(facts: ShopFacts) -> DataFrame:
    """Wide rows delivered a full day or more past the estimate, against distinct orders."""
    delay = days_floor(_estimate(), _delivered())
    agg = facts.orders.agg(
        F.coalesce(F.sum(F.when(delay > 0, F.col("wide_rows"))), F.lit(0)).alias("late_orders"),
        F.count_distinct("order_id").alias("orders"))
    return agg.select(F.col("late_orders").cast("long").alias("late_orders"),
                      round_ratio("late_orders", "orders").alias("late_order_pct"))


# --------------------------------------------------------- approximate

def monthly_buyers_approx(orders: DataFrame, customers: DataFrame,
                          rsd: float = 0.01) -> DataFrame:
    """Per purchase month: exact distinct orders and an estimate of distinct persons.

    ``approx_count_distinct`` keeps a HyperLogLog++ sketch per month, merged
    across partitions; ``rsd`` is its relative standard deviation. The exact
    and the approximate count are separate aggregations joined on the month
    (one row per month each): mixing an exact distinct count into the same
    aggregation would make Spark expand every row with a sketch buffer.
    """
    matched = orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    month = _purchase_month().alias("month")
    exact = matched.groupBy(month).agg(F.count_distinct("order_id").alias("orders"))
    approx = matched.groupBy(month).agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("buyers"))
    both = exact.join(approx, exact["month"].eqNullSafe(approx["month"])).select(
        exact["month"], "orders", F.least("buyers", "orders").alias("buyers"))
    return both.transform(sort_small, "month")
