"""Faulty rows are set aside whole, with the rule they break."""

from __future__ import annotations

from datetime import datetime

from ledgerlens.jobs.shop import QUARANTINE, shop_quality_gate
from ledgerlens.plans.shop_checks import faulty_rows
from tests.frames import raw

NAMES = ("shop_orders", "shop_customers", "shop_order_items", "shop_payments", "shop_products")


def test_rows_that_break_several_rules(spark):
    """Made-up rows: an order that breaks two rules, one that breaks none, and copies of a payment."""
    day = lambda n: datetime(2024, 1, n)
    tables = {
        "shop_orders": [{"order_id": "a", "customer_id": "gone", "order_status": "delivered", "order_purchase_timestamp": day(3)},
                        {"order_id": "b", "customer_id": "x", "order_purchase_timestamp": day(3), "order_delivered_customer_date": day(3)},
                        {"order_id": "c", "customer_id": "x", "order_purchase_timestamp": day(3), "order_delivered_customer_date": day(2)}],
        "shop_customers": [{"customer_id": "x"}, {"customer_id": "x"}],
        "shop_order_items": [{"order_id": "a", "product_id": "p"}, {"order_id": "none", "product_id": "none"}],
        "shop_payments": [{"order_id": "b", "payment_sequential": 1}] * 3 + [{"order_id": "b", "payment_sequential": 2}],
        "shop_products": [{"product_id": "p"}]}
    found = faulty_rows(*[raw(spark, n, tables[n]) for n in NAMES])
    broken = {n: sorted((r["rule"], r[1]) for r in rows.collect()) for n, (_, rows) in found.items()}
    assert broken == {
        "shop_orders": [("delivered before purchase", "c"), ("no delivery time", "a"), ("unknown customer", "a")],
        "shop_order_items": [("item of unknown order", "none"), ("item of unknown product", "none")],
        "shop_payments": [("repeated payment", "b")] * 2, "shop_products": [("no category", "p")]}


def test_quarantine_replaces_earlier_output(spark, odd_dir, small_dir):
    for data in (odd_dir, small_dir):
        counts = {r["rule"]: r["rows_failed"] for r in shop_quality_gate(spark, data).collect()}
    set_aside = [r["rule"] for n in NAMES if n != "shop_customers" for r in spark.table(QUARANTINE + n).select("rule").collect()]
    assert {rule: set_aside.count(rule) for rule in counts} == counts
