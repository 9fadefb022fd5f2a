"""More hand-computed cases; the inputs are made up for the tests."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerlens.plans import league, retail, shop, staff
from ledgerlens.plans.staff_model import attrition_scores
from ledgerlens.sources.tables import read_raw
from tests.frames import raw


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_headline_figures_count_orders_once(spark):
    lines = raw(spark, "store_order_lines", [
        {"order_id": o, "customer_id": c, "sales": D(s), "profit": D(p)}
        for o, c, s, p in (("o1", "a", "100", "10"), ("o1", "a", "50", "-5"), ("o2", "b", "51", "1"))])
    assert rows_of(retail.kpis(lines)) == [(201.0, 6.0, 2.99, 2, 2, 100.5)]


def test_warning_signs_decide_the_risk(spark):
    people = raw(spark, "staff_records", [
        {"EmployeeNumber": i, "OverTime": o, "JobSatisfaction": s, "YearsAtCompany": y, "MonthlyIncome": m, "Attrition": a}
        for i, (o, s, y, m, a) in enumerate([("Yes", 1, 2, 1000, "Yes"), ("Yes", 2, 3, 3000, "No"),
                                             ("No", 4, 10, 5000, "No"), ("No", 1, 1, 3000, "No")])])
    assert [r.employee_number for r in staff.high_risk(people).collect()] == [0]
    assert rows_of(staff.risk_tiers(people)) == [("High", 1, 1, 100.0), ("Low", 1, 0, 0.0), ("Medium", 2, 0, 0.0)]


def test_venues_need_enough_matches(spark):
    balls = spark.createDataFrame([(1, "X", 6), (1, "X", 4), (2, "X", 5), (3, "Y", 90)],
                                  "match_id long, venue string, total_runs int")
    assert rows_of(league.venue_scoring(balls, min_matches=2)) == [("X", 2, 7.5, 10)]


def test_no_clean_orders_means_no_late_ones(spark):
    tables = [raw(spark, f"shop_{t}", []) for t in ("orders", "customers", "payments", "order_items", "products")]
    assert rows_of(shop.late_orders(shop.order_facts(*tables))) == [(0, None)]


def test_a_score_ignores_the_employee_s_own_label(spark, small_dir):
    people = read_raw(spark, small_dir, "staff_records")
    one = people.agg(F.min("EmployeeNumber")).first()[0]
    own = F.col("EmployeeNumber") == one
    flipped = people.withColumn("Attrition", F.when(own, F.when(F.col("Attrition") == "Yes", "No").otherwise("Yes"))
                                .otherwise(F.col("Attrition")))
    before, after = (attrition_scores(p).where(F.col("employee_number") == one).first().attrition_score
                     for p in (people, flipped))
    assert abs(before - after) < 1e-6
