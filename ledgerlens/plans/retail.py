"""Retail sales reports over raw order lines (``store_order_lines``).

Each function takes the raw lines as read with their declared schema and
returns a DataFrame. Money stays exact (decimal) through every sum and is
converted to double only in the output. Repeated lines are counted as they
arrive unless a report says otherwise; ``deduplicate_lines`` publishes a
de-duplicated copy for analyses that need one.

Cleaning and de-duplication produce published tables; see ``clean_lines``
and ``deduplicate_lines``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import (
    month_abbr,
    month_name,
    month_start,
    parse_date,
    round_exact,
    round_ratio,
    to_double,
)
from ledgerlens.operators.aggregates import (
    arg_extreme,
    dense_bins,
    grand_total,
    share_of_total,
    sort_small,
    top_k,
)
from ledgerlens.operators.binning import bin_table, case_bands, cut_bins, histogram
from ledgerlens.operators.ordered import exact_quantiles
from ledgerlens.operators.relational import drop_columns, lag_growth


def _order_date() -> Column:
    return parse_date("order_date")


def _order_month() -> Column:
    return month_start(_order_date())


def _sum_sales() -> Column:
    return F.sum("sales")


def _sum_profit() -> Column:
    return F.sum("profit")


# ---------------------------------------------------------------- cleaning

class UnparseableDates(ValueError):
    """Raised when order or ship dates cannot be parsed; nothing is written."""


def date_problems(lines: DataFrame) -> DataFrame:
    """One row: how many order dates are missing or unparseable, and how many
    ship dates are present but unparseable. Reads only the two date columns."""
    return lines.agg(
        F.count_if(parse_date("order_date").isNull()).alias("bad_order_dates"),
        F.count_if(F.col("ship_date").isNotNull() & parse_date("ship_date").isNull())
        .alias("bad_ship_dates"),
    )


def strict_date(col: str, allow_null: bool = False) -> Column:
    """The date in text column ``col``; one that doesn't parse stops the job."""
    parsed = parse_date(col)
    bad = parsed.isNull() if not allow_null else (F.col(col).isNotNull() & parsed.isNull())
    return F.when(bad, F.raise_error(F.concat(
        F.lit(f"unparseable {col}: "), F.coalesce(F.col(col), F.lit("NULL"))))
    ).otherwise(parsed).cast("date")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Typed order lines for the retail reports.

    Drops ``postal_code``, parses ``order_date`` and ``ship_date`` from
    yyyy-MM-dd text, and adds ``order_year``, ``order_month_num`` and the full
    English ``order_month_name``. Text and money are unchanged; repeated rows
    are kept. A date that does not parse raises an error when the plan runs.
    """
    out = (drop_columns(lines, ["postal_code"])
           .withColumn("order_date", strict_date("order_date"))
           .withColumn("ship_date", strict_date("ship_date", allow_null=True)))
    return out.withColumns({
        "order_year": F.year("order_date"),
        "order_month_num": F.month("order_date"),
        "order_month_name": month_name("order_date"),
    })


# The characters trimmed from both ends of text: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\u000b\f\r"


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Trim every text column, turn blank text into NULL and keep each
    distinct row once. Numeric columns keep their exact values and types."""
    trimmed = lines.select(*[
        (F.nullif(F.btrim(F.col(f.name), F.lit(WHITESPACE)), F.lit(""))
         .alias(f.name)) if f.dataType.simpleString() == "string" else F.col(f.name)
        for f in lines.schema.fields
    ])
    return trimmed.dropDuplicates()


# ------------------------------------------------------------- overview

def date_coverage(lines: DataFrame) -> DataFrame:
    """Order years present, each with the overall first and last order date."""
    dated = lines.select(_order_date().alias("d")).where(F.col("d").isNotNull())
    first = grand_total(dated, F.min("d"))
    last = grand_total(dated, F.max("d"))
    return (dated.select(F.year("d").alias("order_year")).distinct()
            .select("order_year", first.alias("first_date"), last.alias("last_date"))
            .transform(sort_small, "order_year"))


def describe(lines: DataFrame) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of sales, profit,
    discount and quantity; quartiles interpolate at 1 + p (n - 1)."""
    measures = ["sales", "profit", "discount", "quantity"]
    long = lines.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("column"), F.col(m).cast("decimal(18,4)").alias("value"))
        for m in measures])).alias("m")).select("m.column", "m.value")
    stats = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.sum("value").alias("_sum"),
        F.stddev_samp(F.col("value").cast("double")).alias("_std"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
    )
    quartiles = exact_quantiles(long, "value", [0.25, 0.5, 0.75], group=["column"])
    labels = bin_table(lines.sparkSession, measures, "_order", "column")
    out = labels.join(stats, "column", "left").join(quartiles, "column", "left")
    return out.transform(sort_small, "_order").select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        round_ratio("_sum", "count", factor=1).alias("mean"),
        F.round(F.col("_std"), 2).alias("std"),
        round_exact("_min").alias("min"),
        round_exact("q0").alias("p25"),
        round_exact("q1").alias("p50"),
        round_exact("q2").alias("p75"),
        round_exact("_max").alias("max"),
    )


def overall(lines: DataFrame) -> DataFrame:
    """Company-wide sales, profit and margin (100 * profit / sales)."""
    return lines.agg(_sum_sales().alias("s"), _sum_profit().alias("p")).select(
        to_double("s").alias("total_sales"),
        to_double("p").alias("total_profit"),
        round_ratio("p", "s").alias("profit_margin"),
    )


def kpis(lines: DataFrame) -> DataFrame:
    """Sales, profit, margin, distinct orders and customers, order value."""
    agg = lines.agg(
        _sum_sales().alias("s"), _sum_profit().alias("p"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
    )
    return agg.select(
        to_double("s").alias("total_sales"),
        to_double("p").alias("total_profit"),
        round_ratio("p", "s").alias("margin_pct"),
        "total_orders", "total_customers",
        round_ratio("s", "total_orders", factor=1).alias("avg_order_value"),
    )


def sales_cards(lines: DataFrame) -> DataFrame:
    """Dashboard cards: sales, distinct orders, mean sale per line."""
    agg = lines.agg(_sum_sales().alias("s"),
                    F.count_distinct("order_id").alias("total_transactions"),
                    F.count("sales").alias("n"))
    return agg.select(to_double("s").alias("total_sales"), "total_transactions",
                      round_ratio("s", "n", factor=1).alias("avg_sales"))


# ------------------------------------------------------------ categories

def _category_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("category").agg(_sum_sales().alias("s"), _sum_profit().alias("p"))


def category(lines: DataFrame) -> DataFrame:
    """Sales, profit and margin per category, largest sales first."""
    return (_category_totals(lines)
            .transform(sort_small, F.col("s").desc(), F.col("category"))
            .select("category", to_double("s").alias("total_sales"),
                    to_double("p").alias("total_profit"),
                    round_ratio("p", "s").alias("profit_margin")))


def margin_vs_overall(lines: DataFrame) -> DataFrame:
    """Each category's margin beside the company margin, flagged when positive."""
    overall_margin = round_ratio(grand_total(lines, _sum_profit()),
                                 grand_total(lines, _sum_sales()))
    positive = F.coalesce(F.signum("p") * F.signum("s") > 0, F.lit(False))
    return (_category_totals(lines)
            .select("category", round_ratio("p", "s").alias("profit_margin"),
                    overall_margin.alias("overall_margin"), positive.alias("is_positive"))
            .transform(sort_small, "category"))


def category_orders(lines: DataFrame) -> DataFrame:
    """Distinct orders containing each category."""
    return (lines.groupBy("category")
            .agg(F.count_distinct("order_id").alias("total_orders"))
            .transform(sort_small, F.col("total_orders").desc(), "category"))


def top_subcategories(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k sub-categories with the most sales, with their profit."""
    totals = lines.groupBy("sub_category").agg(_sum_sales().alias("s"), _sum_profit().alias("p"))
    return top_k(totals, [F.col("s").desc(), F.col("sub_category").asc_nulls_first()], k).select(
        "sub_category", to_double("s").alias("total_sales"), to_double("p").alias("total_profit"))


# ---------------------------------------------------------------- time

def monthly_sales(lines: DataFrame) -> DataFrame:
    """Sales per calendar month; lines without a date form a NULL month."""
    return (lines.groupBy(_order_month().alias("month")).agg(_sum_sales().alias("s"))
            .transform(sort_small, "month").select("month", to_double("s").alias("total_sales")))


def _monthly_exact(lines: DataFrame) -> DataFrame:
    return lines.groupBy(_order_month().alias("month")).agg(_sum_sales().alias("s"))


def mom_growth(lines: DataFrame) -> DataFrame:
    """Growth of each month's sales over the previous month present.

    The window runs over the monthly totals, at most one row per calendar
    month, so ordering them in one partition is cheap.
    """
    monthly = _monthly_exact(lines).where(F.col("month").isNotNull())
    return (lag_growth(monthly, "month", "s").transform(sort_small, "month")
            .select("month", to_double("s").alias("total_sales"), "growth_pct"))


def best_month(lines: DataFrame) -> DataFrame:
    """The month with the most sales; earliest on ties; NULL month last."""
    monthly = _monthly_exact(lines)
    return top_k(monthly, [F.col("month").isNull(), F.col("s").desc(), F.col("month")], 1).select(
        "month", to_double("s").alias("total_sales"))


def yearly_sales(lines: DataFrame) -> DataFrame:
    """Sales per order year; lines without a date form a NULL year."""
    return (lines.groupBy(F.year(_order_date()).alias("order_year")).agg(_sum_sales().alias("s"))
            .transform(sort_small, "order_year")
            .select("order_year", to_double("s").alias("total_sales")))


def _pooled_months(lines: DataFrame) -> DataFrame:
    dated = lines.where(_order_date().isNotNull())
    return dated.groupBy(F.month(_order_date()).alias("month_num")).agg(_sum_sales().alias("s"))


def seasonality(lines: DataFrame) -> DataFrame:
    """Sales per month of the year, all years pooled, 'Jan' to 'Dec'."""
    return (_pooled_months(lines).transform(sort_small, "month_num")
            .select("month_num", month_abbr("month_num").alias("month"),
                    to_double("s").alias("sales")))


def peak_dip(lines: DataFrame) -> DataFrame:
    """The strongest and weakest pooled month; the lower month wins ties."""
    both = arg_extreme(_pooled_months(lines), "s", [F.col("month_num")])
    return both.select("kind", month_abbr("month_num").alias("month"),
                       to_double("s").alias("sales"))


def customer_trend(lines: DataFrame) -> DataFrame:
    """Active customers and sales per active customer, per month."""
    dated = lines.where(_order_date().isNotNull())
    agg = dated.groupBy(_order_month().alias("month")).agg(
        F.count_distinct("customer_id").alias("active_customers"), _sum_sales().alias("s"))
    return agg.transform(sort_small, "month").select(
        "month", "active_customers",
        round_ratio("s", "active_customers", factor=1).alias("sales_per_customer"))


# ------------------------------------------------------------ customers

def _customer_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id", "customer_name").agg(_sum_sales().alias("s"))


def customer_sales(lines: DataFrame) -> DataFrame:
    """Sales per (customer id, name) pair as stored, largest first."""
    return (_customer_totals(lines)
            .orderBy(F.col("s").desc(), "customer_id", F.col("customer_name").asc_nulls_first())
            .select("customer_id", "customer_name", to_double("s").alias("total_sales")))


def top_customers(lines: DataFrame, k: int = 5) -> DataFrame:
    """The k (id, name) pairs with the most sales."""
    order = [F.col("s").desc(), F.col("customer_id").asc_nulls_first(),
             F.col("customer_name").asc_nulls_first()]
    return top_k(_customer_totals(lines), order, k).select(
        "customer_id", "customer_name", to_double("s").alias("total_sales"))


def customer_segments(lines: DataFrame) -> DataFrame:
    """High (> 5000), Medium (3000 to 5000) or Low value per customer pair."""
    s = F.col("s")
    label = case_bands([(s > Decimal("5000"), "High"),
                        (s.between(Decimal("3000"), Decimal("5000")), "Medium")], "Low")
    return _customer_totals(lines).select(
        "customer_id", "customer_name", to_double("s").alias("total_sales"),
        label.alias("segment"))


def customer_concentration(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k customer names with the most sales and their joint share of all sales."""
    named = lines.where(F.col("customer_name").isNotNull())
    totals = named.groupBy("customer_name").agg(_sum_sales().alias("s"))
    top = top_k(totals, [F.col("s").desc(), F.col("customer_name")], k)
    everything = grand_total(lines, _sum_sales())
    # The top list has at most k rows, so a window over it is tiny.
    top_total = F.sum("s").over(Window.partitionBy())
    return (top.withColumn("top_total", top_total)
            .select("customer_name", to_double("s").alias("total_sales"),
                    to_double("top_total").alias("top_total"),
                    round_ratio("top_total", everything).alias("top_share_pct")))


# ------------------------------------------------------------- products

def top_products(lines: DataFrame, k: int = 5) -> DataFrame:
    """The k (product id, name) pairs with the most sales."""
    totals = lines.groupBy("product_id", "product_name").agg(_sum_sales().alias("s"))
    order = [F.col("s").desc(), F.col("product_id").asc_nulls_first(),
             F.col("product_name").asc_nulls_first()]
    return top_k(totals, order, k).select("product_id", "product_name",
                                          to_double("s").alias("total_sales"))


def top_product_names(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k product names with the most sales, namesakes merged."""
    totals = (lines.where(F.col("product_name").isNotNull())
              .groupBy("product_name").agg(_sum_sales().alias("s")))
    return top_k(totals, [F.col("s").desc(), F.col("product_name")], k).select(
        "product_name", round_exact("s").alias("total_sales"))


def loss_products(lines: DataFrame) -> DataFrame:
    """Products whose summed profit is negative, worst first."""
    totals = lines.groupBy("product_id", "product_name").agg(
        _sum_sales().alias("s"), _sum_profit().alias("p"))
    return (totals.where(F.col("p") < 0)
            .orderBy(F.col("p").asc(), "product_id", F.col("product_name").asc_nulls_first())
            .select("product_id", "product_name", to_double("s").alias("total_sales"),
                    to_double("p").alias("total_profit"),
                    round_ratio("p", "s").alias("profit_margin")))


def customer_retention(lines: DataFrame) -> DataFrame:
    """Per market and order year: customers active that year, how many of
    them buy again in the same market the next year, and that share.

    Years after which the data has no later year are left out. Customers are
    compared by id as stored; the walk-in account counts as one customer.
    Each (customer, market, year) is reduced to one row first, so the join
    to the next year pairs each row with at most one other.
    """
    active = (lines.where(_order_date().isNotNull())
              .select("customer_id", "market", F.year(_order_date()).alias("order_year"))
              .distinct())
    following = active.select("customer_id", "market",
                              (F.col("order_year") - 1).alias("order_year"),
                              F.lit(True).alias("_again"))
    last_year = grand_total(active, F.max("order_year"))
    joined = (active.where(F.col("order_year") < last_year)
              .join(following, ["customer_id", "market", "order_year"], "left"))
    agg = joined.groupBy("market", "order_year").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count("_again").alias("retained_next_year"))
    return agg.withColumn("retention_pct", round_ratio("retained_next_year", "active_customers")) \
        .transform(sort_small, "market", "order_year")


# ---------------------------------------------------------------- losses

def loss_summary(lines: DataFrame) -> DataFrame:
    """Loss lines (profit < 0): count, share of all lines, total and mean loss."""
    loss = F.col("profit") < 0
    agg = lines.agg(F.count_if(loss).alias("loss_count"),
                    F.count(F.lit(1)).alias("n"),
                    F.sum(F.when(loss, F.col("profit"))).alias("total"))
    return agg.select("loss_count", round_ratio("loss_count", "n").alias("loss_pct"),
                      to_double("total").alias("total_loss"),
                      round_ratio("total", "loss_count", factor=1).alias("avg_loss"))


def loss_by_category(lines: DataFrame) -> DataFrame:
    """Per category: number of loss lines and their summed profit, worst first."""
    return (lines.where(F.col("profit") < 0).groupBy("category")
            .agg(F.count(F.lit(1)).alias("loss_orders"), _sum_profit().alias("p"))
            .transform(sort_small, F.col("p").asc(), "category")
            .select("category", "loss_orders", to_double("p").alias("total_loss")))


DISCOUNT_EDGES = [Decimal(x) for x in ("0", "0.10", "0.20", "0.30", "0.40", "0.50", "1.0")]
# Tier labels, in order; the dash is an en dash (U+2013).
DISCOUNT_TIERS = ["0–10%", "10–20%", "20–30%", "30–40%", "40–50%", "50%+"]


def discount_impact(lines: DataFrame) -> DataFrame:
    """Mean profit per discount tier; all six tiers, empty ones NULL."""
    tier = cut_bins(F.col("discount"), DISCOUNT_EDGES, DISCOUNT_TIERS, include_lowest=True)
    agg = (lines.withColumn("discount_tier", tier).where(F.col("discount_tier").isNotNull())
           .groupBy("discount_tier")
           .agg(_sum_profit().alias("p"), F.count("profit").alias("n")))
    tiers = bin_table(lines.sparkSession, DISCOUNT_TIERS, "tier_order", "discount_tier")
    return (dense_bins(tiers, agg, "discount_tier").transform(sort_small, "tier_order")
            .select("tier_order", "discount_tier",
                    round_ratio("p", "n", factor=1).alias("avg_profit")))


def discount_profit(lines: DataFrame) -> DataFrame:
    """Lines, total and mean profit at each discount level."""
    agg = lines.groupBy("discount").agg(F.count(F.lit(1)).alias("n"), _sum_profit().alias("p"),
                                        F.count("profit").alias("np"))
    return agg.transform(sort_small, "discount").select(
        to_double("discount").alias("discount"), "n", to_double("p").alias("total_profit"),
        round_ratio("p", "np", factor=1).alias("avg_profit"))


def ship_delay(lines: DataFrame) -> DataFrame:
    """Days from order to shipment per ship mode, over lines with both dates.

    lines, mean days (rounded to 2 places) and the longest delay; lines
    shipped before they were ordered count with their negative delay.
    """
    ship = parse_date("ship_date")
    dated = lines.where(_order_date().isNotNull() & ship.isNotNull())
    delay = F.date_diff(ship, _order_date())
    agg = dated.groupBy("ship_mode").agg(F.count(F.lit(1)).alias("lines"),
                                         F.sum(delay).alias("_days"),
                                         F.max(delay).alias("max_delay_days"))
    return agg.transform(sort_small, "ship_mode").select(
        "ship_mode", "lines", round_ratio("_days", "lines", factor=1).alias("avg_delay_days"),
        F.col("max_delay_days").cast("int").alias("max_delay_days"))


# --------------------------------------------------------------- regions

def _region_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("region").agg(_sum_sales().alias("s"), _sum_profit().alias("p"))


def region_sales(lines: DataFrame) -> DataFrame:
    """Sales per region, largest first."""
    return (_region_totals(lines).transform(sort_small, F.col("s").desc(), "region")
            .select("region", to_double("s").alias("total_sales")))


def best_region(lines: DataFrame) -> DataFrame:
    """The region with the highest profit; a NULL total ranks first."""
    order = [F.col("p").desc_nulls_first(), F.col("region").asc_nulls_first()]
    return top_k(_region_totals(lines), order, 1).select(
        "region", to_double("p").alias("total_profit"))


def worst_region(lines: DataFrame) -> DataFrame:
    """The region with the lowest profit; a NULL total ranks last."""
    order = [F.col("p").asc_nulls_last(), F.col("region").asc_nulls_first()]
    return top_k(_region_totals(lines), order, 1).select(
        "region", to_double("p").alias("total_profit"))


def region_contribution(lines: DataFrame) -> DataFrame:
    """Sales, profit and share of company sales per region."""
    totals = share_of_total(_region_totals(lines), "s", "sales_pct",
                            total=grand_total(lines, _sum_sales()))
    return totals.transform(sort_small, F.col("s").desc(), "region").select(
        "region", to_double("s").alias("total_sales"), to_double("p").alias("total_profit"),
        "sales_pct")


def market_performance(lines: DataFrame) -> DataFrame:
    """Sales and profit per market, largest sales first."""
    return (lines.groupBy("market").agg(_sum_sales().alias("s"), _sum_profit().alias("p"))
            .transform(sort_small, F.col("s").desc(), "market")
            .select("market", to_double("s").alias("total_sales"),
                    to_double("p").alias("total_profit")))


def region_segment(lines: DataFrame) -> DataFrame:
    """Sales per (segment, region) with per-segment subtotals and a grand total."""
    rolled = lines.rollup("segment", "region").agg(
        _sum_sales().alias("s"), F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "segment")
             .otherwise("total"))
    return (rolled.select(level.alias("level"), "segment", "region",
                          to_double("s").alias("total_sales"), "gid")
            .transform(sort_small, "gid", "segment", "region").drop("gid"))


# ---------------------------------------------------------- distributions

def distribution(lines: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histograms of line sales and line profit."""
    long = lines.select(F.explode(F.array(
        F.struct(F.lit("sales").alias("measure"), F.col("sales").cast("double").alias("value")),
        F.struct(F.lit("profit").alias("measure"), F.col("profit").cast("double").alias("value")),
    )).alias("m")).select("m.measure", "m.value")
    return histogram(long, "value", bins, by=["measure"]).transform(sort_small, "measure", "bin")


SALES_QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def sales_quantiles_approx(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate sales quantiles per category from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per group, merged across
    partitions, so memory does not grow with the data. Relative rank error is
    about 1 / accuracy; every returned value is an actual sales value.
    """
    qs = F.percentile_approx("sales", SALES_QUANTILES, accuracy)
    agg = lines.where(F.col("sales").isNotNull()).groupBy("category").agg(
        F.count("sales").alias("n"), qs.alias("q"))
    names = ["p25", "p50", "p75", "p90", "p99"]
    return agg.select("category", "n", *[
        F.col("q")[i].cast("double").alias(name) for i, name in enumerate(names)])
