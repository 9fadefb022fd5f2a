"""Address history of the shop's customers, and visits to its site, each derived from one person's rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ADDRESS = ["customer_zip_code_prefix", "customer_city", "customer_state"]


def order_addresses(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """When each person ordered, and the address of that order. Orders of unknown customers are left out."""
    known = customers.select("customer_id", "customer_unique_id", *ADDRESS).dropDuplicates(["customer_id"])
    return orders.join(known, "customer_id").select("customer_unique_id", "order_purchase_timestamp", "order_id", *ADDRESS)


def address_periods(addresses: DataFrame) -> DataFrame:
    """Periods of unchanged address per person, each valid until the next one starts.

    Of several orders at the same time, only the one with the largest id
    counts. A return to an earlier address starts a new period.
    """
    person, at = "customer_unique_id", "order_purchase_timestamp"
    once = addresses.groupBy(person, at).agg(F.max(F.struct("order_id", *ADDRESS)).alias("x"))
    by_time = Window.partitionBy(person).orderBy(at)
    place = F.struct(*[F.col(f"x.{c}") for c in ADDRESS])
    starts = once.withColumn("same", place.eqNullSafe(F.lag(place).over(by_time))).where("not same")
    return starts.select(person, *[f"x.{c}" for c in ADDRESS], F.col(at).alias("valid_from"),
                         F.lead(at).over(by_time).alias("valid_to"))


def site_events(events: DataFrame) -> DataFrame:
    """What visits are made of: user, time, event and whether it is a purchase. Events without user or time are left out."""
    return events.where("user_id is not null and ts is not null").select(
        "user_id", "ts", "event_id", F.coalesce(F.col("event_type") == "purchase", F.lit(False)).alias("purchase"))


def visits(events: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Runs of a user's events without a longer ``pause``, with their distinct events and purchases.

    Events are first joined within each user's hour. What is then put in order
    per user are these parts, of which an hour has only a few, so a user with
    a large share of all events is still spread over many tasks.
    """
    longest = F.expr(f"interval {pause}")

    def run_start(start: str, last_end: Column) -> Column:
        """``start`` if a run starts here, as the row before ended at ``last_end``; else NULL."""
        new = F.coalesce(F.col(start) - last_end > longest, F.lit(True))
        return F.when(new, F.col(start))

    running = lambda window: window.rowsBetween(Window.unboundedPreceding, 0)
    in_hour = Window.partitionBy("user_id", F.to_date("ts"), F.hour("ts")).orderBy("ts")
    parts = (events.withColumn("new", run_start("ts", F.lag("ts").over(in_hour)))
             .withColumn("part", F.max("new").over(running(in_hour))).drop("new"))
    by_part = Window.partitionBy("user_id").orderBy("part")
    joined = (parts.groupBy("user_id", "part").agg(F.max("ts").alias("end"))
              .withColumn("new", run_start("part", F.lag("end").over(by_part)))
              .select("user_id", "part", F.max("new").over(running(by_part)).alias("visit_start")))
    return (parts.join(joined, ["user_id", "part"]).groupBy("user_id", "visit_start")
            .agg(F.max("ts").alias("visit_end"), F.count_distinct("event_id").alias("events"),
                 F.count_distinct(F.when(F.col("purchase"), F.col("event_id"))).alias("purchases")))
