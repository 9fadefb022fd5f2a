"""Patterns in retail sales: customers stored twice, what is bought next, and unusual months."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import month_start, parse_date, to_double
from ledgerlens.operators.aggregates import grand_total
from ledgerlens.session import checkpoint_root


#: Names whose shortened forms one task makes, about half a million.
_NAMES_PER_TASK = 5000


def _shortened(text: Column, edits: int) -> Column:
    """``text`` and all it can become by leaving out up to ``edits`` characters."""
    # Each text with the place of its last cut. The next cut is there or behind, so every choice is made once.
    last = found = F.array(F.struct(text.alias("text"), F.lit(1).alias("at")))
    for _ in range(edits):
        last = F.flatten(F.transform(last, lambda t: F.transform(
            F.sequence(t["at"], F.greatest(F.length(t["text"]), t["at"])),
            lambda i: F.struct(F.concat(F.substring(t["text"], F.lit(1), i - 1), F.substring(t["text"], i + 1, F.length(t["text"])))
                               .alias("text"), i.alias("at")))))
        found = F.concat(found, last)
    return F.array_distinct(found["text"])


def duplicate_customers(customers: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of customers of one country and state whose names are at most ``edits`` edits apart.

    Two such names become equal by leaving out up to ``edits`` characters of
    each. So every different name is filed under all it can be shortened to,
    and only names that meet there are compared. Namesakes are paired
    afterwards, so a common name is compared once. Case and the amount of
    white space don't matter.

    There are about a hundred shortened forms to a name. They are kept as
    numbers, made in many tasks and sorted once, so that names of one form
    come to stand together.
    """
    checkpoint_root(customers.sparkSession)
    area = ["country", "state"]
    name = F.lower(F.regexp_replace("customer_name", r"\s+", " "))
    people = (customers.select(*area, "customer_id", "customer_name", name.alias("name"))
              .dropna(subset=[*area, "customer_name"]).checkpoint())
    names = people.select(*area, "name").distinct()
    names = (names.repartition(-(-names.count() // _NAMES_PER_TASK) or 1)
             .withColumn("number", F.monotonically_increasing_id()).checkpoint())
    filed = (names.select("number", *area, F.explode(_shortened(F.col("name"), edits)).alias("short"))
             .select(F.xxhash64(*area, "short").alias("form"), "number"))
    others = Window.partitionBy("form").orderBy("number").rowsBetween(1, Window.unboundedFollowing)
    met = (filed.withColumn("others", F.collect_list("number").over(others))
           .select(F.col("number").alias("one"), F.explode("others").alias("two")).where("one < two").distinct())
    # Different forms can have one number, so the areas are compared again.
    close = (met.join(names.withColumnRenamed("number", "one"), "one")
             .join(names.withColumnsRenamed({"number": "two", "name": "other"}), [*area, "two"])
             .select(*area, "name", "other", F.levenshtein("name", "other", edits).alias("edits")).where("edits >= 0"))
    near = close.unionByName(names.select(*area, "name", F.col("name").alias("other"), F.lit(0).alias("edits")))
    a, b = (people.select(*area, F.col("name").alias(key), F.struct("customer_id", "customer_name").alias(side))
            for key, side in (("name", "x"), ("other", "y")))
    pairs = near.join(a, [*area, "name"]).join(b, [*area, "other"]).where("edits > 0 or x.customer_id < y.customer_id")
    return pairs.select("edits", F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).select(
        F.col("a.customer_id").alias("customer_a"), F.col("b.customer_id").alias("customer_b"),
        F.col("a.customer_name").alias("name_a"), F.col("b.customer_name").alias("name_b"), "edits")


def purchase_sequences(lines: DataFrame, least_share: float = 0.1) -> DataFrame:
    """Lists of sub-categories that at least ``least_share`` of all customers bought one after another.

    Lists grow by one entry at a time. For each customer and list only the
    earliest date is kept on which the list can be complete: any later
    purchase that could follow the list also follows that date. A list is
    grown further only if enough customers follow it.

    The lists found are sent to every task. How many there are depends on how
    much a customer buys, not on the number of customers: each list takes up
    ``least_share`` of all customers.
    """
    checkpoint_root(lines.sparkSession)
    day = parse_date("order_date")
    # One row per customer and sub-category, with its days in order: as many as the calendar has at most.
    bought = (lines.groupBy("customer_id", "sub_category")
              .agg(F.array_sort(F.collect_set(day)).alias("days"), F.max(day).alias("last")).checkpoint())
    share = F.lit(str(least_share)).cast("decimal(10,6)")
    least = lines.sparkSession.range(1).select(F.ceil(grand_total(bought, F.count_distinct("customer_id")) * share)).first()[0]
    of_list = F.count(F.lit(1)).alias("customers")
    common = (bought.where("sub_category is not null").groupBy("sub_category").agg(of_list, F.count("customer_id").alias("known"))
              .where(F.col("known") >= least).checkpoint())
    items = bought.join(F.broadcast(common.select("sub_category")), "sub_category", "left_semi")

    def grown(lists: DataFrame) -> DataFrame:
        later = F.get(F.filter("days", lambda d: d > F.col("day")), 0)
        return lists.join(items, "customer_id").where("last > day").select(
            "customer_id", F.concat("sequence", F.array("sub_category")).alias("sequence"), later.alias("day"))

    reached = items.select("customer_id", F.array("sub_category").alias("sequence"), F.get("days", 0).alias("day"))
    levels = [common.select(F.array("sub_category").alias("sequence"), "customers", F.lit(None).cast("long").alias("before"))]
    while True:
        shorter = levels[-1].select(F.col("sequence").alias("start"), F.col("customers").alias("before"))
        found = grown(reached).groupBy("sequence").agg(of_list).where(F.col("customers") >= least)
        found = (found.withColumn("start", F.slice("sequence", 1, F.size("sequence") - 1))
                 .join(shorter, "start").checkpoint())
        if found.isEmpty():
            break
        levels.append(found.drop("start"))
        starts = F.broadcast(found.select(F.col("start").alias("sequence")).distinct())
        reached = (grown(reached.join(starts, "sequence", "left_semi"))
                   .join(F.broadcast(found.select("sequence")), "sequence", "left_semi").checkpoint())
    return reduce(DataFrame.unionByName, levels).select(
        "sequence", "customers", (F.col("customers") / F.col("before")).alias("next_share"))


#: Exact for sums of money, and for the halves that medians of even counts bring in.
_EXACT = "decimal(34,8)"


def _median(values: Column) -> Column:
    """Exact median of an array of exact numbers."""
    ordered = F.sort_array(values)
    middle = lambda k: F.get(ordered, ((F.size(values) - k) / 2).cast("int"))
    return ((middle(1) + middle(0)).cast(_EXACT) * F.lit("0.5").cast("decimal(2,1)")).cast(_EXACT)


def unusual_months(lines: DataFrame, around: int = 6, factor: int = 5) -> DataFrame:
    """Sales per market, category and month against what trend and season lead to expect.

    Trend is the median of the months ``around``, season the median distance
    from it in the same month of all years. A month is unusual if its gap is
    over ``factor`` times the median gap. The level is new where the medians
    of the half-years before and after differ by as much, and by no less than
    nearby. Medians are hardly moved by single odd months. Lines are summed
    per month first; all arithmetic is exact.
    """
    once = lines.select("row_id", "market", "category", "order_date", "sales").dropDuplicates(["row_id"])
    total = F.sum("sales").cast(_EXACT).alias("sales")
    group = ["market", "category"]
    monthly = once.groupBy(*group, month_start(parse_date("order_date")).alias("month")).agg(total)
    ends = Window.partitionBy(F.lit(0))
    spans = (monthly.groupBy(*group).agg(F.min("month").alias("first"), F.max("month").alias("last"))
             .select(*group, F.min("first").over(ends).alias("first"), F.max("last").over(ends).alias("last")))
    nothing = spans.select(*group, F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"),
                           F.lit(0).cast(_EXACT).alias("sales"))
    every = monthly.unionByName(nothing).groupBy(*group, "month").agg(F.sum("sales").cast(_EXACT).alias("sales"))
    whole = Window.partitionBy(*group)
    near = lambda a, b: whole.orderBy("month").rowsBetween(a, b)
    median = lambda c, window: _median(F.collect_list(c).over(window))
    half = lambda a: F.when(F.count(F.lit(1)).over(near(a, a + 5)) == 6, median("level", near(a, a + 5)))
    found = (every.withColumn("trend", median("sales", near(-around, around)))
             .withColumn("off", (F.col("sales") - F.col("trend")).cast(_EXACT))
             .withColumn("season", median("off", Window.partitionBy(*group, F.month("month"))))
             .withColumn("expected", (F.col("trend") + F.col("season")).cast(_EXACT))
             .withColumn("gap", F.abs(F.col("sales") - F.col("expected")).cast(_EXACT))
             .withColumn("limit", F.lit(factor) * median("gap", whole))
             .withColumn("level", (F.col("sales") - F.col("season")).cast(_EXACT))
             .withColumn("shift", half(0) - half(-6)))
    size = F.abs("shift")
    return found.withColumn("most", F.max(size).over(near(-5, 5))).select(
        *group, "month", to_double("sales").alias("sales"), to_double("expected").alias("expected"),
        (F.col("gap") > F.col("limit")).alias("unusual"), to_double("shift").alias("shift"),
        F.coalesce((size > F.col("limit")) & (size >= F.col("most")), F.lit(False)).alias("new_level"))
