"""Workforce attrition reports over the HR export (``staff_records``).

A leaver is a row whose ``Attrition`` is exactly 'Yes'. Every rate is
100 * leavers / rows, rounded to 2 places half away from zero. Repeated rows
are counted as they appear in the export unless a report says otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import concat_label, round_exact, round_ratio, snake_case
from ledgerlens.operators.aggregates import (
    dense_bins,
    grand_total,
    rate_by,
    sort_small,
    value_counts,
)
from ledgerlens.operators.binning import bin_table, case_bands, cut_bins, histogram
from ledgerlens.operators.ordered import exact_quantiles, global_ntile


def _left() -> Column:
    return F.col("Attrition") == "Yes"


def _income() -> Column:
    return F.col("MonthlyIncome")


def prepare(raw: DataFrame) -> DataFrame:
    """snake_case column names plus ``attrition_num`` (1 for 'Yes', else 0)."""
    renamed = raw.select(*[F.col(c).alias(snake_case(c)) for c in raw.columns])
    return renamed.withColumn(
        "attrition_num", F.when(F.col("attrition") == "Yes", 1).otherwise(0).cast("int"))


def overall(raw: DataFrame) -> DataFrame:
    """Head count, leavers and the company attrition rate."""
    return rate_by(raw, [], _left(), total="total_employees", hits="employees_left")


def attrition_split(raw: DataFrame) -> DataFrame:
    """Rows per Attrition value, with shares."""
    return value_counts(raw, "Attrition", out_value="attrition")


def by_department(raw: DataFrame) -> DataFrame:
    """Attrition per department as stored, highest rate first."""
    out = rate_by(raw, [F.col("Department").alias("department")], _left())
    return out.transform(sort_small, F.col("attrition_rate_pct").desc(),
                         F.col("department").asc_nulls_first())


AGE_BANDS = ["18-25", "26-35", "36-45", "46-55", "55+"]


def by_age_band(raw: DataFrame) -> DataFrame:
    """Attrition per age band; every row is placed, NULL ages in '55+'."""
    age = F.col("Age")
    band = case_bands([(age < 26, "18-25"), (age.between(26, 35), "26-35"),
                       (age.between(36, 45), "36-45"), (age.between(46, 55), "46-55")], "55+")
    return rate_by(raw, [band.alias("age_group")], _left()).transform(sort_small, "age_group")


AGE_EDGES = [18, 25, 35, 45, 55, 65]


def by_age_cut(raw: DataFrame) -> DataFrame:
    """Attrition per right-closed age bin (18,25] ... (55,65]; all five listed."""
    band = cut_bins(F.col("Age"), AGE_EDGES, AGE_BANDS)
    placed = raw.withColumn("age_group", band).where(F.col("age_group").isNotNull())
    agg = placed.groupBy("age_group").agg(F.count(F.lit(1)).alias("total"),
                                          F.count_if(_left()).alias("left_count"))
    bands = bin_table(raw.sparkSession, AGE_BANDS, "_order", "age_group")
    out = dense_bins(bands, agg, "age_group").select(
        "_order", "age_group",
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        F.coalesce("left_count", F.lit(0)).cast("long").alias("left_count"))
    return out.withColumn("attrition_rate_pct", round_ratio("left_count", "total")) \
        .transform(sort_small, "_order").drop("_order")


def salary_quartiles(raw: DataFrame) -> DataFrame:
    """Four equal-count income tiles (ties by employee number), with attrition.

    The tile of each row comes from its global position, computed with
    range-partitioned prefix counts, so no single task sorts the workforce.
    """
    order = [_income().asc_nulls_last(), F.col("EmployeeNumber").asc_nulls_last()]
    # Only the columns the tiles need are numbered (and materialised).
    narrow = raw.select("MonthlyIncome", "EmployeeNumber", "Attrition")
    tiled = global_ntile(narrow, order, 4, "_tile")
    out = rate_by(tiled, [concat_label("Q", F.col("_tile")).alias("quartile")], _left(),
                  extra=[F.min(_income()).alias("min_salary"),
                         F.max(_income()).alias("max_salary")])
    return out.select("quartile", "min_salary", "max_salary", "total", "left_count",
                      "attrition_rate_pct").transform(sort_small, "quartile")


def income_stats(raw: DataFrame) -> DataFrame:
    """Mean, median, min and max monthly income per Attrition value."""
    rows = raw.where(F.col("Attrition").isNotNull()).select(
        F.col("Attrition").alias("attrition"), _income().alias("income"))
    agg = rows.groupBy("attrition").agg(F.sum("income").alias("s"), F.count("income").alias("n"),
                                        F.min("income").alias("min"), F.max("income").alias("max"))
    medians = exact_quantiles(rows, "income", [0.5], group=["attrition"])
    return (agg.join(medians, "attrition", "left").transform(sort_small, "attrition")
            .select("attrition", round_ratio("s", "n", factor=1).alias("mean"),
                    round_exact("q0").alias("median"), "min", "max"))


def income_histogram(raw: DataFrame, bins: int = 30) -> DataFrame:
    """Thirty-bin income histogram per Attrition value over its own range."""
    rows = raw.select(F.col("Attrition").alias("attrition"), _income().alias("income"))
    return (histogram(rows, "income", bins, by=["attrition"])
            .transform(sort_small, "attrition", "bin"))


def _role_rates(rows: DataFrame) -> DataFrame:
    return rate_by(rows, [F.col("JobRole").alias("job_role")], _left())


def role_rank(raw: DataFrame) -> DataFrame:
    """Attrition per job role, ranked on the rounded rate (ties share a rank).

    The rank window runs over one row per role, a small table.
    """
    rates = _role_rates(raw)
    rank = F.rank().over(Window.orderBy(F.col("attrition_rate_pct").desc()))
    return rates.withColumn("attrition_rank", rank.cast("int")).transform(sort_small, 
        "attrition_rank", F.col("job_role").asc_nulls_first())


def sliced_role_rates(raw: DataFrame, departments: Iterable[str]) -> DataFrame:
    """Attrition per job role among the given departments (matched as stored)."""
    chosen = list(departments)
    if not chosen:
        return _role_rates(raw.where(F.lit(False)))
    return _role_rates(raw.where(F.col("Department").isin(chosen))).transform(sort_small, 
        F.col("attrition_rate_pct").desc(), F.col("job_role").asc_nulls_first())


def largest_departments(raw: DataFrame, n: int = 2) -> DataFrame:
    """The n departments with the most rows (ties by name) -- a default slice."""
    counts = raw.where(F.col("Department").isNotNull()).groupBy("Department").count()
    return counts.orderBy(F.col("count").desc(), "Department").limit(n).select("Department")


def by_overtime(raw: DataFrame) -> DataFrame:
    """Attrition and mean income (whole number) with and without overtime."""
    out = rate_by(raw, [F.col("OverTime").alias("over_time")], _left(), total="total_employees",
                  extra=[F.sum(_income()).alias("_s"), F.count(_income()).alias("_n")])
    return out.select("over_time", "total_employees", "left_count", "attrition_rate_pct",
                      round_ratio("_s", "_n", digits=0, factor=1).alias("avg_monthly_income")) \
        .transform(sort_small, F.col("over_time").asc_nulls_first())


def by_satisfaction(raw: DataFrame) -> DataFrame:
    """Attrition per job satisfaction score, ascending."""
    rows = raw.where(F.col("JobSatisfaction").isNotNull())
    return rate_by(rows, [F.col("JobSatisfaction").alias("job_satisfaction")], _left()) \
        .transform(sort_small, "job_satisfaction")


def by_travel_and_marital(raw: DataFrame) -> DataFrame:
    """Attrition per business-travel frequency and per marital status.

    One row per (attribute, value) as stored, in one pass: each employee
    row is stacked once per attribute.
    """
    stacked = raw.select(_left().alias("_left"), F.explode(F.array(
        F.struct(F.lit("business_travel").alias("attribute"),
                 F.col("BusinessTravel").alias("value")),
        F.struct(F.lit("marital_status").alias("attribute"), F.col("MaritalStatus").alias("value")),
    )).alias("a")).select("_left", "a.attribute", "a.value")
    return rate_by(stacked, ["attribute", "value"], F.col("_left")).transform(sort_small, 
        "attribute", F.col("attrition_rate_pct").desc(), F.col("value").asc_nulls_first())


PROMOTION_BANDS = ["0", "1-2", "3-5", "6-10", "11+"]


def by_promotion_gap(raw: DataFrame) -> DataFrame:
    """Attrition by years since the last promotion, in bands 0, 1-2, 3-5,
    6-10 and 11+ (a missing value gets its own NULL band), in band order."""
    gap = F.col("YearsSinceLastPromotion")
    band = case_bands([(gap <= 0, "0"), (gap <= 2, "1-2"), (gap <= 5, "3-5"),
                       (gap <= 10, "6-10"), (gap > 10, "11+")], None)
    order = F.array_position(F.array(*[F.lit(b) for b in PROMOTION_BANDS]), F.col("promotion_gap"))
    return (rate_by(raw, [band.alias("promotion_gap")], _left())
            .transform(sort_small, order.asc_nulls_last()))


def _warning_signs(raw: DataFrame) -> list[Column]:
    mean_income = grand_total(raw, F.avg(_income()))
    return [
        F.coalesce(F.col("OverTime") == "Yes", F.lit(False)),
        F.coalesce(F.col("JobSatisfaction") <= 2, F.lit(False)),
        F.coalesce(F.col("YearsAtCompany") <= 3, F.lit(False)),
        F.coalesce(_income() < mean_income, F.lit(False)),
    ]


def high_risk(raw: DataFrame) -> DataFrame:
    """Employees showing all four warning signs, lowest income first."""
    signs = _warning_signs(raw)
    every = signs[0] & signs[1] & signs[2] & signs[3]
    return raw.where(every).orderBy(_income().asc_nulls_last(), "EmployeeNumber").select(
        F.col("EmployeeNumber").alias("employee_number"), F.col("Age").alias("age"),
        F.col("Department").alias("department"), F.col("JobRole").alias("job_role"),
        _income().alias("monthly_income"), F.col("YearsAtCompany").alias("years_at_company"),
        F.col("JobSatisfaction").alias("job_satisfaction"), F.col("OverTime").alias("over_time"),
        F.col("Attrition").alias("attrition"))


def risk_tiers(raw: DataFrame) -> DataFrame:
    """High (4 signs), Medium (2-3) or Low (0-1) risk, with attrition per tier."""
    count = sum(s.cast("int") for s in _warning_signs(raw))
    tier = case_bands([(count == 4, "High"), (count >= 2, "Medium")], "Low")
    return rate_by(raw, [tier.alias("risk_tier")], _left()).transform(sort_small, "risk_tier")


def tenure_cumulative(raw: DataFrame) -> DataFrame:
    """Attrition per year of tenure with a running count of leavers.

    The running sum is a window over one row per tenure value (a few dozen),
    with the NULL tenure last.
    """
    rates = rate_by(raw, [F.col("YearsAtCompany").alias("years_at_company")], _left())
    running = Window.orderBy(F.col("years_at_company").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return rates.withColumn("cumulative_attrition", F.sum("left_count").over(running)) \
        .transform(sort_small, F.col("years_at_company").asc_nulls_last())


def income_quantiles_approx(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate income deciles per department from a mergeable sketch."""
    rows = raw.where(_income().isNotNull())
    agg = rows.groupBy(F.col("Department").alias("department")).agg(
        F.count(_income()).alias("n"),
        F.percentile_approx(_income(), [0.1, 0.5, 0.9], accuracy).alias("q"))
    return agg.select("department", "n", *[
        F.col("q")[i].cast("int").alias(name) for i, name in enumerate(["p10", "p50", "p90"])])
