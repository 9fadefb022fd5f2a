"""Hand-computed cases for the rules the reports follow.

The inputs are made up for the tests; each states a rule and the value
worked out by hand.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerlens.functions import days_floor, days_trunc, round_ratio
from ledgerlens.plans import league, retail, shop, staff
from tests.frames import raw


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


# ------------------------------------------------------------ rounding

def test_round_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(201, 20000), (-201, 20000), (1, 3), (2, 3), (1, 0), (None, 1)],
                               "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d")).collect()]
    assert got == [1.01, -1.01, 33.33, 66.67, None, None]


def test_round_ratio_on_exact_decimals(spark):
    df = spark.createDataFrame([(D("1.0050"), D("100.00"))], "n decimal(14,4), d decimal(12,2)")
    assert df.select(round_ratio("n", "d", factor=1, digits=4)).first()[0] == 0.0101


# ------------------------------------------------------------ retail

def test_month_over_month_growth_with_a_gap_and_a_zero(spark):
    lines = raw(spark, "store_order_lines", [
        {"order_date": "2020-01-10", "sales": D("100.00")},
        {"order_date": "2020-03-02", "sales": D("0.00")},
        {"order_date": "2020-04-05", "sales": D("50.00")},
    ])
    assert rows_of(retail.mom_growth(lines)) == [
        (dt.date(2020, 3, 1), 0.0, -100.0), (dt.date(2020, 4, 1), 50.0, None)]


def test_pooled_months_merge_years(spark):
    lines = raw(spark, "store_order_lines", [
        {"order_date": "2020-01-10", "sales": D("10.00")},
        {"order_date": "2021-01-11", "sales": D("20.00")},
    ])
    assert len(retail.monthly_sales(lines).collect()) == 2
    assert rows_of(retail.seasonality(lines)) == [(1, "Jan", 30.0)]


def test_namesakes_stay_apart_by_id_and_merge_by_name(spark):
    lines = raw(spark, "store_order_lines", [
        {"customer_id": "A", "customer_name": "Sam", "sales": D("10.00")},
        {"customer_id": "B", "customer_name": "Sam", "sales": D("20.00")},
    ])
    assert len(retail.customer_sales(lines).collect()) == 2
    got = retail.customer_concentration(lines).collect()
    assert [(r.customer_name, r.total_sales, r.top_share_pct) for r in got] == [("Sam", 30.0, 100.0)]


def test_customer_value_segments_on_exact_totals(spark):
    values = ["2999.99", "3000.00", "5000.00", "5000.01"]
    lines = raw(spark, "store_order_lines", [
        {"customer_id": str(i), "customer_name": "n", "sales": D(v)} for i, v in enumerate(values)
    ] + [{"customer_id": "x", "customer_name": "n", "sales": None}])
    got = {r.customer_id: r.segment for r in retail.customer_segments(lines).collect()}
    assert got == {"0": "Low", "1": "Medium", "2": "Medium", "3": "High", "x": "Low"}


def test_discount_tiers_are_right_closed_and_all_listed(spark):
    discounts = ["0", "0.10", "0.11", "0.80"]
    lines = raw(spark, "store_order_lines", [
        {"discount": D(d), "profit": D("10.0000") * (i + 1)} for i, d in enumerate(discounts)])
    got = rows_of(retail.discount_impact(lines))
    assert got == [(1, "0–10%", 15.0), (2, "10–20%", 30.0), (3, "20–30%", None),
                   (4, "30–40%", None), (5, "40–50%", None), (6, "50%+", 40.0)]


def test_best_and_worst_region_with_a_null_total(spark):
    lines = raw(spark, "store_order_lines", [
        {"region": "A", "profit": D("5")}, {"region": "B", "profit": D("-3")},
        {"region": "C", "profit": None}])
    assert rows_of(retail.worst_region(lines)) == [("B", -3.0)]
    assert rows_of(retail.best_region(lines)) == [("C", None)]


def test_describe_interpolates_quartiles(spark):
    lines = raw(spark, "store_order_lines", [{"quantity": q} for q in (1, 2, 3, 10)])
    row = [r for r in retail.describe(lines).collect() if r.column == "quantity"][0]
    assert (row["count"], row.mean, row.std, row.p25, row.p50, row.p75) == (4, 4.0, 4.08, 1.75, 2.5, 4.75)


def test_histogram_places_the_maximum_in_the_last_bin(spark):
    lines = raw(spark, "store_order_lines", [{"sales": D(v), "profit": D(v)} for v in ("0", "15", "30")])
    hist = [r for r in retail.distribution(lines).collect() if r.measure == "sales"]
    counts = {r.bin: r["count"] for r in hist}
    assert len(hist) == 30 and counts[1] == 1 and counts[16] == 1 and counts[30] == 1
    assert sum(counts.values()) == 3


def test_deduplicate_trims_and_keeps_distinct_rows(spark):
    lines = raw(spark, "store_order_lines", [
        {"row_id": 1, "customer_name": "Ann "}, {"row_id": 1, "customer_name": "Ann"},
        {"row_id": 2, "customer_name": " \t"}])
    got = sorted(rows_of(retail.deduplicate_lines(lines).select("row_id", "customer_name")))
    assert got == [(1, "Ann"), (2, None)]


# --------------------------------------------------------------- shop

def _shop_tables(spark, payments, items, delivered="2021-01-05 00:00:00",
                 estimate="2021-01-03 00:00:00", people=("p1",)):
    orders = raw(spark, "shop_orders", [{
        "order_id": f"o{i + 1}", "customer_id": f"c{i + 1}", "order_status": "delivered",
        "order_purchase_timestamp": ts("2021-01-01 00:00:00"),
        "order_approved_at": ts("2021-01-01 01:00:00"),
        "order_delivered_carrier_date": ts("2021-01-02 00:00:00"),
        "order_delivered_customer_date": ts(delivered),
        "order_estimated_delivery_date": ts(estimate)} for i in range(len(people))])
    customers = raw(spark, "shop_customers", [{"customer_id": f"c{i + 1}", "customer_unique_id": p,
                                               "customer_state": "S"} for i, p in enumerate(people)])
    pays = raw(spark, "shop_payments", [{"order_id": "o1", "payment_sequential": i + 1,
                                         "payment_type": "credit", "payment_value": D(v)}
                                        for i, v in enumerate(payments)])
    its = raw(spark, "shop_order_items", [{"order_id": "o1", "order_item_id": i + 1,
                                           "product_id": "x", "price": D(v)}
                                          for i, v in enumerate(items)])
    products = raw(spark, "shop_products", [{"product_id": "y", "product_category_name": "toys"}])
    return orders, customers, pays, its, products


def test_wide_table_fans_out_payments_times_items(spark):
    tables = _shop_tables(spark, ["60", "40"], ["10", "20", "70"])
    wide = shop.build_master(*tables)
    assert wide.count() == 6
    agg = wide.agg(F.sum("payment_value"), F.sum("price")).first()
    assert (float(agg[0]), float(agg[1])) == (300.0, 200.0)
    assert {r.product_category_name for r in wide.collect()} == {"Unknown"}
    facts = shop.order_facts(*tables)
    assert rows_of(shop.kpis(facts)) == [(1, 300.0, 50.0)]
    assert [r.avg_order_value for r in shop.monthly_revenue(facts).collect()] == [300.0]
    assert rows_of(shop.category_performance(facts)) == [("Unknown", 1, 200.0, 33.33)]
    assert rows_of(shop.payment_distribution(facts)) == [("credit", 6, 100.0)]


def test_late_rows_count_per_wide_row(spark):
    facts = shop.order_facts(*_shop_tables(spark, ["60", "40"], ["10", "20", "70"]))
    assert rows_of(shop.late_orders(facts)) == [(6, 600.0)]


def test_on_time_boundary_and_whole_day_lateness(spark):
    for delivered, status, late in [("2021-01-03 00:00:00", "On Time", 0),
                                     ("2021-01-03 05:00:00", "Late", 0),
                                     ("2021-01-04 00:00:00", "Late", 1)]:
        facts = shop.order_facts(*_shop_tables(spark, ["1"], ["1"], delivered=delivered))
        assert shop.delivery_status(facts).first().delivery_status == status
        assert shop.late_orders(facts).first().late_orders == late


def test_day_spans_truncate_and_floor(spark):
    df = spark.createDataFrame([(ts("2021-01-01 23:00:00"), ts("2021-01-02 01:00:00")),
                                (ts("2021-01-02 12:00:00"), ts("2021-01-01 00:00:00"))],
                               "a timestamp_ntz, b timestamp_ntz")
    got = rows_of(df.select(days_trunc("a", "b"), days_floor("a", "b")))
    assert got == [(0, 0), (-1, -2)]


def test_pareto_ties_share_a_running_share(spark):
    orders, customers, _, items, products = _shop_tables(spark, [], ["1"], people=("n", "a", "b", "c"))
    pays = raw(spark, "shop_payments", [
        {"order_id": o, "payment_sequential": 1, "payment_type": "credit", "payment_value": D(v)}
        for o, v in (("o2", "40"), ("o3", "40"), ("o4", "20"))])
    facts = shop.order_facts(orders, customers, pays, items, products)
    got = {r.customer_unique_id: r.cumulative_percentage for r in shop.pareto(facts).collect()}
    assert got == {"n": None, "a": 80.0, "b": 80.0, "c": 100.0}


# -------------------------------------------------------------- staff

def test_age_bands_and_right_closed_cuts(spark):
    recs = raw(spark, "staff_records", [{"Age": a, "Attrition": "No"} for a in (18, 25, 55, 66, None)])
    bands = {r.age_group: r.total for r in staff.by_age_band(recs).collect()}
    assert bands == {"18-25": 2, "46-55": 1, "55+": 2}
    cut = {r.age_group: r.total for r in staff.by_age_cut(recs).collect()}
    assert cut == {"18-25": 1, "26-35": 0, "36-45": 0, "46-55": 1, "55+": 0}


def test_quartiles_of_ten_equal_incomes(spark):
    recs = raw(spark, "staff_records", [{"EmployeeNumber": i, "MonthlyIncome": 5000,
                                        "Attrition": "No"} for i in range(10)])
    assert [r.total for r in staff.salary_quartiles(recs).collect()] == [3, 3, 2, 2]


def test_rank_on_rounded_rates(spark):
    rows = ([{"JobRole": "a", "Attrition": "Yes" if i < 1 else "No"} for i in range(3)]
            + [{"JobRole": "b", "Attrition": "Yes" if i < 3333 else "No"} for i in range(10000)]
            + [{"JobRole": "c", "Attrition": "Yes" if i < 1 else "No"} for i in range(10)])
    got = {r.job_role: r.attrition_rank for r in staff.role_rank(raw(spark, "staff_records", rows)).collect()}
    assert got == {"a": 1, "b": 1, "c": 3}


def test_rounding_tie_of_the_overall_rate(spark):
    rows = [{"Attrition": "Yes" if i < 201 else "No"} for i in range(20000)]
    assert staff.overall(raw(spark, "staff_records", rows)).first().attrition_rate_pct == 1.01


def test_prepare_names_columns_in_snake_case(spark):
    prepared = staff.prepare(raw(spark, "staff_records", [{"EmployeeNumber": 1, "Attrition": "Yes"}]))
    assert prepared.columns[:3] == ["employee_number", "age", "attrition"]
    assert "years_since_last_promotion" in prepared.columns
    assert prepared.first().attrition_num == 1


# ------------------------------------------------------------- league

def _matches(spark):
    base = {"season": 2020, "venue": "V", "team1": "A", "team2": "B", "toss_winner": "A",
            "toss_decision": "bat", "match_type": "League", "date": "2020-04-01"}
    return league.clean_matches(raw(spark, "league_matches", [
        dict(base, id=1, winner="A"), dict(base, id=2, winner=None)]))


def test_no_result_matches_in_toss_and_season_reports(spark):
    m = _matches(spark)
    assert rows_of(league.toss_by_decision(m)) == [("bat", "Won", 1, 100.0)]
    overall = {r.toss_won_match: r.percentage for r in league.toss_overall(m).collect()}
    assert overall == {True: 50.0, False: 50.0}
    d = league.enrich_deliveries(raw(spark, "league_deliveries", [
        {"match_id": 1, "inning": 1, "batter": "x", "total_runs": 300, "batsman_runs": 300}]), m)
    assert [r.avg_runs_per_match for r in league.season_trend(d).collect()] == [300.0]
    assert [r.avg_runs_per_match for r in league.season_average(d, m).collect()] == [150.0]
    assert rows_of(league.win_rate(m)) == [("A", 2, 1, 50.0)]


def test_wicket_kinds_credited_to_bowlers(spark):
    d = raw(spark, "league_deliveries", [
        {"bowler": "b", "is_wicket": 1, "dismissal_kind": k} for k in ("caught", "run out", None)])
    assert rows_of(league.top_bowlers(d)) == [("b", 1)]
    assert rows_of(league.top_bowlers(d, keep_unknown_kind=True)) == [("b", 2)]


def test_retention_counts_next_year_buyers_in_the_same_market(spark):
    lines = raw(spark, "store_order_lines", [
        {"customer_id": "a", "market": "EU", "order_date": "2020-03-01"},
        {"customer_id": "a", "market": "EU", "order_date": "2021-05-01"},
        {"customer_id": "b", "market": "EU", "order_date": "2020-06-01"},
        {"customer_id": "c", "market": "EU", "order_date": "2020-07-01"},
        {"customer_id": "c", "market": "US", "order_date": "2021-01-01"},
    ])
    got = rows_of(retail.customer_retention(lines))
    # 2021 is the last year present, so only 2020 cohorts are reported.
    assert got == [("EU", 2020, 3, 1, 33.33)]


def test_phase_scoring_and_economy_follow_cricket_rules(spark):
    balls = raw(spark, "league_deliveries", [
        {"batting_team": "T", "bowler": "b", "over": 0, "total_runs": 4, "extra_runs": 0, "is_wicket": 0},
        {"batting_team": "T", "bowler": "b", "over": 0, "total_runs": 1, "extra_runs": 1,
         "extras_type": "wides", "is_wicket": 0},
        {"batting_team": "T", "bowler": "b", "over": 15, "total_runs": 0, "extra_runs": 0, "is_wicket": 1},
        {"batting_team": "T", "bowler": "b", "over": 15, "total_runs": 1, "extra_runs": 1,
         "extras_type": "legbyes", "is_wicket": 0},
    ])
    phases = rows_of(league.phase_scoring(balls))
    assert phases == [("T", "powerplay", 5, 0, 1, 30.0), ("T", "death", 1, 1, 2, 3.0)]
    # The wide is charged but not a legal ball; the leg-bye is a legal ball not charged.
    assert rows_of(league.bowler_economy(balls, min_balls=1)) == [("b", 3, 5, 10.0, 33.33)]


def test_seller_performance_counts_each_item_once(spark):
    orders, _, pays, _, _ = _shop_tables(spark, ["60", "40"], [])
    items = raw(spark, "shop_order_items", [
        {"order_id": "o1", "order_item_id": 1, "seller_id": "s1", "price": D("10"),
         "freight_value": D("1"), "shipping_limit_date": ts("2021-01-01 12:00:00")},
        {"order_id": "o1", "order_item_id": 2, "seller_id": "s1", "price": D("20"),
         "freight_value": D("2"), "shipping_limit_date": ts("2021-01-03 00:00:00")},
    ])
    # The carrier took the order on 2021-01-02, after the first item's limit.
    assert rows_of(shop.seller_performance(orders, items)) == [("s1", 2, 1, 30.0, 3.0, 50.0)]


def test_promotion_gap_bands_are_closed_on_the_right(spark):
    gaps = [0, 1, 2, 3, 5, 6, 10, 11]
    recs = raw(spark, "staff_records", [{"YearsSinceLastPromotion": g, "Attrition": "Yes" if g == 11 else "No"}
                                        for g in gaps])
    got = rows_of(staff.by_promotion_gap(recs))
    assert got == [("0", 1, 0, 0.0), ("1-2", 2, 0, 0.0), ("3-5", 2, 0, 0.0),
                   ("6-10", 2, 0, 0.0), ("11+", 1, 1, 100.0)]


def test_freight_share_per_state_and_category(spark):
    orders, customers, _, _, products = _shop_tables(spark, ["1"], [])
    items = raw(spark, "shop_order_items", [
        {"order_id": "o1", "order_item_id": 1, "product_id": "y", "price": D("30"), "freight_value": D("3")},
        {"order_id": "o1", "order_item_id": 2, "product_id": "z", "price": D("10"), "freight_value": D("5")},
    ])
    got = rows_of(shop.freight_share(orders, customers, items, products))
    assert got == [("S", "Unknown", 1, 10.0, 5.0, 50.0), ("S", "toys", 1, 30.0, 3.0, 10.0)]
