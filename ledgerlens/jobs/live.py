"""Streaming jobs: daily sales, order statuses, innings scorecards, address history and site visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import shop_history
from ledgerlens.session import state_location
from ledgerlens.sources.publish import publish_table
from ledgerlens.sources.tables import read_raw, stream_raw, table_path
from ledgerlens.streaming import live
from ledgerlens.streaming.rebuild import follow

ADDRESS_TABLE = "shop_address_history"


def retail_live_daily_sales(spark, data_dir):
    return live.live_daily_sales(spark, data_dir)


def shop_live_order_status(spark, data_dir):
    return live.live_order_status(spark, data_dir)


def league_live_scorecard(spark, data_dir):
    return live.live_scorecard(spark, data_dir)


def shop_customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the orders that have arrived since the last run, and publish every customer's address history."""
    customers = read_raw(spark, data_dir, "shop_customers")
    history = follow(stream_raw(spark, data_dir, "shop_orders"),
                     state_location(spark, ADDRESS_TABLE, table_path(data_dir, "shop_orders")), ["customer_unique_id"],
                     lambda orders: shop_history.order_addresses(orders, customers), shop_history.address_periods)
    return publish_table(spark, history, ADDRESS_TABLE)


def shop_live_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the site events that have arrived since the last run, and return every user's visits."""
    return follow(stream_raw(spark, data_dir, "events"),
                  state_location(spark, "shop_live_visits", table_path(data_dir, "events")), ["user_id"],
                  shop_history.site_events, shop_history.visits)
