"""Shop jobs over the five ``shop_*`` tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans import shop, shop_backlog, shop_buyers, shop_checks, shop_models, shop_periods, shop_promise
from ledgerlens.session import state_location, table_location
from ledgerlens.sources.csv import csv_sink
from ledgerlens.sources.publish import publish_table
from ledgerlens.sources.tables import read_raw, table_path
from ledgerlens.streaming.live import partition_ids

MASTER_TABLE = "shop_master"
MASTER_EXPORT = "shop_master_csv"
PAYMENT_CHECK_TABLE = "shop_payment_check"
PAYMENT_MISMATCH_TABLE = "shop_payment_mismatches"
QUARANTINE = "quarantine_"


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "shop_orders")


def _tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [orders(spark, data_dir)] + [
        read_raw(spark, data_dir, name)
        for name in ("shop_customers", "shop_payments", "shop_order_items", "shop_products")]


def wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide order table, planned from the raw tables (not materialised)."""
    return shop.build_master(*_tables(spark, data_dir))


def facts(spark: SparkSession, data_dir: str) -> shop.ShopFacts:
    """Per-order aggregates equivalent to the wide table, for the reports."""
    return shop.order_facts(*_tables(spark, data_dir))


def shop_master_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the wide table, then export it as fully quoted UTF-8 CSV.

    The export is written from the published table, so the join runs once.
    """
    published = publish_table(spark, wide(spark, data_dir), MASTER_TABLE)
    csv_sink(published, table_location(spark, MASTER_EXPORT), quote_all=True)
    return published


def shop_status_counts(spark, data_dir):
    return shop.status_counts(orders(spark, data_dir))


def shop_clean_orders(spark, data_dir):
    return shop.clean_orders(orders(spark, data_dir))


def shop_kpis(spark, data_dir):
    return shop.kpis(facts(spark, data_dir))


def shop_monthly_revenue(spark, data_dir):
    return shop.monthly_revenue(facts(spark, data_dir))


def shop_monthly_orders(spark, data_dir):
    return shop.monthly_orders(facts(spark, data_dir))


def shop_seasonality(spark, data_dir):
    return shop.seasonality(facts(spark, data_dir))


def shop_top_customers(spark, data_dir):
    return shop.top_customers(facts(spark, data_dir))


def shop_customer_concentration(spark, data_dir):
    return shop.customer_concentration(facts(spark, data_dir))


def shop_repeat_vs_new(spark, data_dir):
    return shop.repeat_vs_new(facts(spark, data_dir))


def shop_pareto(spark, data_dir):
    return shop.pareto(facts(spark, data_dir))


def shop_category_performance(spark, data_dir):
    return shop.category_performance(facts(spark, data_dir))


def shop_top_categories(spark, data_dir):
    return shop.top_categories(facts(spark, data_dir))


def shop_top_states(spark, data_dir):
    return shop.top_states(facts(spark, data_dir))


def shop_payment_distribution(spark, data_dir):
    return shop.payment_distribution(facts(spark, data_dir))


def shop_payment_revenue(spark, data_dir):
    return shop.payment_revenue(facts(spark, data_dir))


def shop_delivery_status(spark, data_dir):
    return shop.delivery_status(facts(spark, data_dir))


def shop_avg_delivery_days(spark, data_dir):
    return shop.avg_delivery_days(facts(spark, data_dir))


def shop_avg_delivery_days_floor(spark, data_dir):
    return shop.avg_delivery_days_floor(facts(spark, data_dir))


def shop_late_orders(spark, data_dir):
    return shop.late_orders(facts(spark, data_dir))


def shop_repeat_revenue(spark, data_dir):
    return shop.repeat_revenue(facts(spark, data_dir))


def shop_monthly_buyers_approx(spark, data_dir):
    return shop.monthly_buyers_approx(orders(spark, data_dir),
                                      read_raw(spark, data_dir, "shop_customers"))


def shop_customer_rfm_clusters(spark, data_dir):
    return shop_models.rfm_clusters(orders(spark, data_dir),
                                    read_raw(spark, data_dir, "shop_customers"),
                                    read_raw(spark, data_dir, "shop_payments"))


def shop_revenue_forecast(spark, data_dir):
    return shop_models.revenue_forecast(orders(spark, data_dir),
                                        read_raw(spark, data_dir, "shop_payments"))


def shop_delivery_promise(spark, data_dir):
    return shop_promise.delivery_promise(
        shop.clean_orders(orders(spark, data_dir)),
        *[read_raw(spark, data_dir, t) for t in ("shop_customers", "shop_order_items", "shop_products")])


def shop_delivery_by_state(spark, data_dir):
    return shop.delivery_by_state(facts(spark, data_dir))


def shop_seller_performance(spark, data_dir):
    return shop.seller_performance(orders(spark, data_dir),
                                   read_raw(spark, data_dir, "shop_order_items"))


def shop_category_delivery_delay(spark, data_dir):
    return shop.category_delivery_delay(orders(spark, data_dir),
                                        read_raw(spark, data_dir, "shop_order_items"),
                                        read_raw(spark, data_dir, "shop_products"))


def shop_freight_share(spark, data_dir):
    return shop.freight_share(orders(spark, data_dir),
                              read_raw(spark, data_dir, "shop_customers"),
                              read_raw(spark, data_dir, "shop_order_items"),
                              read_raw(spark, data_dir, "shop_products"))


def shop_cohort_value(spark, data_dir):
    return shop_buyers.cohort_value(orders(spark, data_dir), read_raw(spark, data_dir, "shop_customers"),
                                    read_raw(spark, data_dir, "shop_payments"))


def shop_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the comparison of every order, and from it the orders that don't match."""
    checked = publish_table(spark, shop_buyers.payment_reconciliation(
        orders(spark, data_dir), read_raw(spark, data_dir, "shop_order_items"),
        read_raw(spark, data_dir, "shop_payments")), PAYMENT_CHECK_TABLE)
    publish_table(spark, checked.where("result <> 'matched'"), PAYMENT_MISMATCH_TABLE)
    return checked


def shop_open_orders(spark, data_dir):
    return shop_backlog.open_orders(orders(spark, data_dir), read_raw(spark, data_dir, "shop_customers"))


def store_daily_buyers(spark: SparkSession, where: str, orders: DataFrame, customers: DataFrame) -> None:
    """Add the summaries of the days that ``orders`` has to those under ``where``, without touching others.

    Each day must come with all of its orders. Storing a day again changes nothing.
    """
    version = max(partition_ids(spark, where, "version"), default=-1) + 1
    shop_periods.daily_summaries(orders, customers).write.parquet(f"{where}/version={version}")


def shop_period_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of every purchase day, then answer all periods of whole months from the summaries alone."""
    where = state_location(spark, "shop_period_buyers", table_path(data_dir, "shop_orders"))
    store_daily_buyers(spark, where, orders(spark, data_dir), read_raw(spark, data_dir, "shop_customers"))
    return shop_periods.period_buyers(spark.read.parquet(where))


def shop_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the faulty rows of each shop table as ``quarantine_<table>``, and count them per rule."""
    names = ("shop_orders", "shop_customers", "shop_order_items", "shop_payments", "shop_products")
    tables = {name: read_raw(spark, data_dir, name) for name in names}
    reports = []
    for name, (rules, rows) in shop_checks.faulty_rows(*tables.values()).items():
        found = publish_table(spark, rows, QUARANTINE + name).groupBy("rule").agg(F.count(F.lit(1)).alias("n"))
        checked = tables[name].select(F.count(F.lit(1))).scalar()
        reports.append(spark.createDataFrame([(r,) for r in rules], "rule string").join(found, "rule", "left").select(
            "rule", checked.alias("rows_checked"), F.coalesce("n", F.lit(0)).alias("rows_failed")))
    return reduce(DataFrame.unionByName, reports)
