"""Workforce jobs over ``staff_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import staff, staff_model, staff_trends
from ledgerlens.sources.publish import publish_table
from ledgerlens.sources.tables import read_raw

PREPARED_TABLE = "staff_prepared"


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "staff_records")


def staff_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_table(spark, staff.prepare(records(spark, data_dir)), PREPARED_TABLE)


def staff_overall(spark, data_dir):
    return staff.overall(records(spark, data_dir))


def staff_attrition_split(spark, data_dir):
    return staff.attrition_split(records(spark, data_dir))


def staff_by_department(spark, data_dir):
    return staff.by_department(records(spark, data_dir))


def staff_by_age_band(spark, data_dir):
    return staff.by_age_band(records(spark, data_dir))


def staff_by_age_cut(spark, data_dir):
    return staff.by_age_cut(records(spark, data_dir))


def staff_salary_quartiles(spark, data_dir):
    return staff.salary_quartiles(records(spark, data_dir))


def staff_income_stats(spark, data_dir):
    return staff.income_stats(records(spark, data_dir))


def staff_income_histogram(spark, data_dir):
    return staff.income_histogram(records(spark, data_dir))


def staff_role_rank(spark, data_dir):
    return staff.role_rank(records(spark, data_dir))


def staff_by_overtime(spark, data_dir):
    return staff.by_overtime(records(spark, data_dir))


def staff_by_satisfaction(spark, data_dir):
    return staff.by_satisfaction(records(spark, data_dir))


def staff_high_risk(spark, data_dir):
    return staff.high_risk(records(spark, data_dir))


def staff_tenure_cumulative(spark, data_dir):
    return staff.tenure_cumulative(records(spark, data_dir))


def staff_risk_tiers(spark, data_dir):
    return staff.risk_tiers(records(spark, data_dir))


def staff_income_quantiles_approx(spark, data_dir):
    return staff.income_quantiles_approx(records(spark, data_dir))


def staff_attrition_model(spark, data_dir):
    return staff_model.attrition_scores(records(spark, data_dir))


def staff_sliced_role_rates(spark: SparkSession, data_dir: str, departments: list[str] | None = None) -> DataFrame:
    """Role attrition within some departments, by default the two largest.

    Only the chosen department names, at most two values, come back to the
    driver to build the filter.
    """
    raw = records(spark, data_dir)
    if departments is None:
        departments = [r["Department"] for r in staff.largest_departments(raw, 2).collect()]
    return staff.sliced_role_rates(raw, departments)


def staff_attrition_by_travel(spark, data_dir):
    return staff.by_travel_and_marital(records(spark, data_dir))


def staff_promotion_gap(spark, data_dir):
    return staff.by_promotion_gap(records(spark, data_dir))


def staff_attrition_drivers(spark, data_dir):
    return staff_trends.attrition_drivers(records(spark, data_dir))


def staff_monthly_turnover(spark, data_dir):
    return staff_trends.monthly_turnover(read_raw(spark, data_dir, "staff_employment"), records(spark, data_dir))


def staff_survival_curves(spark, data_dir):
    return staff_trends.survival_curves(read_raw(spark, data_dir, "staff_employment"), records(spark, data_dir))
