"""Retail jobs over ``store_order_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import retail, retail_baskets, retail_patterns
from ledgerlens.sources.publish import publish_table
from ledgerlens.sources.tables import read_raw

CLEAN_TABLE = "retail_lines_clean"
DEDUP_TABLE = "retail_lines_dedup"
CUSTOMER_TABLE = "retail_customers"


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "store_order_lines")


def retail_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the dates, then publish the cleaned lines.

    The check reads only the two date columns; if any date is bad the job
    stops before writing, so the previous table stays in place.
    """
    raw = lines(spark, data_dir)
    problems = retail.date_problems(raw).first()
    if problems["bad_order_dates"] or problems["bad_ship_dates"]:
        raise retail.UnparseableDates(
            f"{problems['bad_order_dates']} order dates and {problems['bad_ship_dates']} "
            "ship dates are missing or unparseable; nothing was written")
    return publish_table(spark, retail.clean_lines(raw), CLEAN_TABLE, partition_by="order_year")


def retail_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_table(spark, retail.deduplicate_lines(lines(spark, data_dir)), DEDUP_TABLE)


def retail_date_coverage(spark, data_dir):
    return retail.date_coverage(lines(spark, data_dir))


def retail_describe(spark, data_dir):
    return retail.describe(lines(spark, data_dir))


def retail_overall(spark, data_dir):
    return retail.overall(lines(spark, data_dir))


def retail_kpis(spark, data_dir):
    return retail.kpis(lines(spark, data_dir))


def retail_category(spark, data_dir):
    return retail.category(lines(spark, data_dir))


def retail_margin_vs_overall(spark, data_dir):
    return retail.margin_vs_overall(lines(spark, data_dir))


def retail_monthly_sales(spark, data_dir):
    return retail.monthly_sales(lines(spark, data_dir))


def retail_mom_growth(spark, data_dir):
    return retail.mom_growth(lines(spark, data_dir))


def retail_best_month(spark, data_dir):
    return retail.best_month(lines(spark, data_dir))


def retail_seasonality(spark, data_dir):
    return retail.seasonality(lines(spark, data_dir))


def retail_peak_dip(spark, data_dir):
    return retail.peak_dip(lines(spark, data_dir))


def retail_customer_sales(spark, data_dir):
    return retail.customer_sales(lines(spark, data_dir))


def retail_top_customers(spark, data_dir):
    return retail.top_customers(lines(spark, data_dir))


def retail_customer_segments(spark, data_dir):
    return retail.customer_segments(lines(spark, data_dir))


def retail_customer_concentration(spark, data_dir):
    return retail.customer_concentration(lines(spark, data_dir))


def retail_top_products(spark, data_dir):
    return retail.top_products(lines(spark, data_dir))


def retail_top_product_names(spark, data_dir):
    return retail.top_product_names(lines(spark, data_dir))


def retail_loss_products(spark, data_dir):
    return retail.loss_products(lines(spark, data_dir))


def retail_loss_summary(spark, data_dir):
    return retail.loss_summary(lines(spark, data_dir))


def retail_loss_by_category(spark, data_dir):
    return retail.loss_by_category(lines(spark, data_dir))


def retail_discount_impact(spark, data_dir):
    return retail.discount_impact(lines(spark, data_dir))


def retail_region_sales(spark, data_dir):
    return retail.region_sales(lines(spark, data_dir))


def retail_best_region(spark, data_dir):
    return retail.best_region(lines(spark, data_dir))


def retail_worst_region(spark, data_dir):
    return retail.worst_region(lines(spark, data_dir))


def retail_sales_cards(spark, data_dir):
    return retail.sales_cards(lines(spark, data_dir))


def retail_category_orders(spark, data_dir):
    return retail.category_orders(lines(spark, data_dir))


def retail_yearly_sales(spark, data_dir):
    return retail.yearly_sales(lines(spark, data_dir))


def retail_region_contribution(spark, data_dir):
    return retail.region_contribution(lines(spark, data_dir))


def retail_market_performance(spark, data_dir):
    return retail.market_performance(lines(spark, data_dir))


def retail_discount_profit(spark, data_dir):
    return retail.discount_profit(lines(spark, data_dir))


def retail_top_subcategories(spark, data_dir):
    return retail.top_subcategories(lines(spark, data_dir))


def retail_region_segment(spark, data_dir):
    return retail.region_segment(lines(spark, data_dir))


def retail_customer_trend(spark, data_dir):
    return retail.customer_trend(lines(spark, data_dir))


def retail_distribution(spark, data_dir):
    return retail.distribution(lines(spark, data_dir))


def retail_sales_quantiles_approx(spark, data_dir):
    return retail.sales_quantiles_approx(lines(spark, data_dir))


def retail_ship_delay(spark, data_dir):
    return retail.ship_delay(lines(spark, data_dir))


def retail_customer_retention(spark, data_dir):
    return retail.customer_retention(lines(spark, data_dir))


def retail_basket_size(spark, data_dir):
    return retail_baskets.basket_size(lines(spark, data_dir))


def retail_bought_together(spark, data_dir):
    return retail_baskets.bought_together(lines(spark, data_dir))


def retail_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one clean record per customer."""
    return publish_table(spark, retail_baskets.customer_master(lines(spark, data_dir)), CUSTOMER_TABLE)


def retail_duplicate_customers(spark, data_dir):
    return retail_patterns.duplicate_customers(retail_baskets.customer_master(lines(spark, data_dir)))


def retail_purchase_sequences(spark, data_dir):
    return retail_patterns.purchase_sequences(lines(spark, data_dir))


def retail_unusual_months(spark, data_dir):
    return retail_patterns.unusual_months(lines(spark, data_dir))
