"""Publishing keeps the earlier table on failure; refinement and quantiles have no special sizes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import ordered
from ledgerlens.plans.shop import late_orders, order_facts
from ledgerlens.plans.shop_models import lloyd_refine
from ledgerlens.sources.publish import publish_table
from tests.frames import raw


def test_failed_publish_keeps_the_earlier_rows(spark):
    publish_table(spark, spark.range(3), "kept_on_failure")
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("no")).cast("long")).alias("id"))
    with pytest.raises(Exception):
        publish_table(spark, broken, "kept_on_failure")
    assert spark.table("kept_on_failure").count() == 3


def test_same_columns_are_swapped_without_a_gap(spark, monkeypatch):
    """An unchanged table is never dropped; other columns and partitions replace it in full."""
    first = publish_table(spark, spark.range(3), "swapped")
    assert first.count() == 3
    said = []
    run = type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: said.append(text) or run(self, text, *a, **k))
    assert publish_table(spark, spark.range(5), "swapped").count() == 5
    assert len(said) == 1 and "SET LOCATION" in said[0]
    wider = spark.range(6).withColumn("part", F.col("id") % 2)
    for rows in (wider, wider.where("id > 1"), wider.where("part = 0")):
        table = publish_table(spark, rows, "swapped", partition_by="part")
        assert sorted(table.collect()) == sorted(rows.collect()) == sorted(spark.table("swapped").select("id", "part").collect())
    assert publish_table(spark, spark.range(2), "swapped").columns == ["id"]
    assert not spark.catalog.tableExists("swapped__next")


def test_refinement_settles_and_fills_empty_clusters(spark):
    """Points made up so that all start in one of three clusters."""
    points = spark.range(600).select("id", (F.col("id") * F.col("id") % 997 / 10.0).alias("x"), F.lit(0).alias("c"))
    rows = lloyd_refine(points, ["x"], "c", 3).collect()
    means = {c: sum(r.x for r in rows if r.c == c) / sum(r.c == c for r in rows) for c in {r.c for r in rows}}
    assert len(means) == 3
    for r in rows:
        assert (r.x - means[r.c]) ** 2 <= min((r.x - m) ** 2 for m in means.values()) * (1 + 1e-9) + 1e-9


@pytest.mark.parametrize("limit", [0, 200_000])
def test_null_group_has_quantiles_too(spark, monkeypatch, limit):
    monkeypatch.setattr(ordered, "MAX_BROADCAST_LOOKUPS", limit)
    df = spark.createDataFrame([(None, 1), (None, 3), ("a", 5)], "g string, v int")
    got = {r.g: float(r.q0) for r in ordered.exact_quantiles(df, "v", [0.5], group=["g"]).collect()}
    assert got == {None: 2.0, "a": 5.0}


def test_no_orders_are_no_late_orders(spark):
    tables = [raw(spark, t, []) for t in ("shop_orders", "shop_customers", "shop_payments", "shop_order_items", "shop_products")]
    assert late_orders(order_facts(*tables)).first()["late_orders"] == 0
