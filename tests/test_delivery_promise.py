"""Delivery promises against a plain computation and on the sample's orders."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ledgerlens.jobs.shop import shop_delivery_promise
from ledgerlens.plans.shop_promise import delivery_promise
from tests.frames import raw

TABLES = ("shop_customers", "shop_order_items", "shop_products")


def test_nine_of_ten_sample_orders_arrive_in_time(spark, small_dir):
    rows = shop_delivery_promise(spark, small_dir).collect()
    days = sorted(r.delivery_days for r in rows)
    smallest = days[-(-len(days) * 9 // 10) - 1]
    assert len(rows) == len({r.order_id for r in rows}) >= 2000
    assert 0.87 <= sum(r.kept for r in rows) / len(rows) <= 0.94
    assert sum(r.promise_days for r in rows) / len(rows) <= 1.1 * smallest


def test_matches_plain_computation(spark):
    """Orders made up for the test: two states, three weights, some without customer or items."""
    start = datetime(2020, 1, 5, 12)
    grams = {"p0": 500, "p1": 5000, "p2": None}
    made = [(f"o{i}", "AB"[i % 3 == 0] if i % 10 else None, f"p{i % 4}", start + timedelta(days=i % 50), (i * i) % 17 + (i % 3 == 0) * 9)
            for i in range(200)]
    orders = raw(spark, "shop_orders", [{"order_id": o, "customer_id": f"c{o}", "order_purchase_timestamp": at,
                                         "order_delivered_customer_date": at + timedelta(days=d, hours=5)} for o, _, _, at, d in made])
    customers = raw(spark, "shop_customers", [{"customer_id": f"c{o}", "customer_state": s} for o, s, *_ in made if s])
    items = raw(spark, "shop_order_items", [{"order_id": o, "order_item_id": 1, "product_id": p} for o, _, p, *_ in made] * 2)
    products = raw(spark, "shop_products", [{"product_id": p, "product_weight_g": g} for p, g in grams.items()])
    got = {r.order_id: r for r in delivery_promise(orders, customers, items, products, folds=3, trust=20).collect()}
    fold = {r.order_id: r.f for r in orders.select("order_id", F.pmod(F.xxhash64("order_id"), F.lit(3)).alias("f")).collect()}
    group = {o: (s or "", "light" if p == "p0" else "medium" if p == "p1" else "unknown", at.month) for o, s, p, at, _ in made}
    for o, *_, d in made:
        share = None
        for level in range(4):
            n = Counter(x[-1] for x in made if fold[x[0]] != fold[o] and group[x[0]][:level] == group[o][:level])
            total = n.total()
            share = {day: (sum(n[e] for e in n if e <= day) + (20 * share[day] if share else 0)) / (total + (20 if share else 0))
                     for day in range(30)}
        promise = min(day for day in share if share[day] >= 0.9 - 1e-12)
        assert (got[o].delivery_days, got[o].promise_days, got[o].kept) == (d, promise, d <= promise), o


def test_no_orders_and_a_single_one(spark):
    others = [raw(spark, t, []) for t in TABLES]
    assert delivery_promise(raw(spark, "shop_orders", []), *others).collect() == []
    at = datetime(2020, 1, 1)
    one = raw(spark, "shop_orders", [{"order_id": "a", "order_purchase_timestamp": at, "order_delivered_customer_date": at}])
    assert [tuple(r) for r in delivery_promise(one, *others).collect()] == [("a", 0, None, None)]
