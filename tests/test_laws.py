"""Reports without one fixed answer, checked against the laws they promise
and against brute-force computations over the same tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.jobs import league as league_jobs
from ledgerlens.jobs import retail as retail_jobs
from ledgerlens.jobs import shop as shop_jobs
from ledgerlens.jobs import staff as staff_jobs
from ledgerlens.operators.ordered import global_ntile, prefix_sum
from ledgerlens.plans import league, staff
from ledgerlens.sources.tables import read_raw
from tests.helpers import duckdb_rows


def _rank_ok(values: np.ndarray, q: float, picked: float) -> bool:
    """The picked value's rank range overlaps |r - qn| <= 0.01 n + 1."""
    n = len(values)
    lo = int(np.sum(values < picked)) + 1
    hi = int(np.sum(values <= picked))
    if hi < lo:
        return False
    target = q * n
    slack = 0.01 * n + 1
    return not (hi < target - slack or lo > target + slack)


def test_sales_quantiles_approx_within_rank_error(spark, odd_dir):
    got = retail_jobs.retail_sales_quantiles_approx(spark, odd_dir).collect()
    _, rows = duckdb_rows(odd_dir, "SELECT category, CAST(sales AS DOUBLE) FROM store_order_lines WHERE sales IS NOT NULL")
    frame = pd.DataFrame(rows, columns=["category", "sales"])
    for r in got:
        vals = np.sort(frame.loc[frame.category == r.category, "sales"].to_numpy())
        assert r.n == len(vals)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vals, q, r[name]), (r.category, name)


def test_income_quantiles_approx_within_rank_error(spark, odd_dir):
    got = staff_jobs.staff_income_quantiles_approx(spark, odd_dir).collect()
    _, rows = duckdb_rows(odd_dir, "SELECT Department, MonthlyIncome FROM staff_records WHERE MonthlyIncome IS NOT NULL")
    frame = pd.DataFrame(rows, columns=["department", "income"])
    for r in got:
        vals = np.sort(frame.loc[frame.department == r.department, "income"].to_numpy())
        assert r.n == len(vals)
        for q, name in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            assert _rank_ok(vals, q, r[name]), (r.department, name)


def test_monthly_buyers_approx_within_five_percent(spark, small_dir):
    got = {r.month: r for r in shop_jobs.shop_monthly_buyers_approx(spark, small_dir).collect()}
    _, rows = duckdb_rows(small_dir, """
        SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE), count(DISTINCT o.order_id),
               count(DISTINCT c.customer_unique_id)
        FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id GROUP BY 1""")
    assert len(got) == len(rows)
    for month, orders, buyers in rows:
        r = got[month]
        assert r.orders == orders
        assert abs(r.buyers - buyers) <= 0.05 * buyers and r.buyers <= r.orders


def test_rfm_clusters_nearest_mean(spark, odd_dir):
    out = shop_jobs.shop_customer_rfm_clusters(spark, odd_dir).toPandas()
    assert out.customer_unique_id.is_unique
    feats = out[["recency_days", "frequency", "monetary"]].astype(float)
    std = feats.std(ddof=0).replace(0, np.nan)
    z = ((feats - feats.mean()) / std).fillna(0.0).to_numpy()
    labels = out.cluster.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    means = {k: z[labels == k].mean(axis=0) for k in set(labels)}
    for point, own in zip(z, labels):
        d_own = np.sum((point - means[own]) ** 2)
        for k, m in means.items():
            assert d_own <= np.sum((point - m) ** 2) * (1 + 1e-9) + 1e-12


def test_rfm_features_match_brute_force(spark, small_dir):
    out = {r.customer_unique_id: r for r in shop_jobs.shop_customer_rfm_clusters(spark, small_dir).collect()}
    _, rows = duckdb_rows(small_dir, """
        WITH p AS (SELECT DISTINCT * FROM shop_payments),
        v AS (SELECT order_id, sum(payment_value) AS val FROM p GROUP BY 1),
        d AS (SELECT o.order_id, c.customer_unique_id, CAST(o.order_purchase_timestamp AS DATE) AS pd, v.val
              FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
              LEFT JOIN v ON v.order_id = o.order_id WHERE o.order_status = 'delivered')
        SELECT customer_unique_id, (SELECT max(pd) FROM d) - max(pd), count(DISTINCT order_id), coalesce(sum(val), 0)
        FROM d GROUP BY 1""")
    assert len(rows) == len(out)
    for uid, recency, freq, monetary in rows:
        r = out[uid]
        assert (r.recency_days, r.frequency) == (recency, freq)
        assert abs(r.monetary - float(monetary)) < 1e-6


def _auc(scores: np.ndarray, labels: np.ndarray) -> float:
    ranks = pd.Series(scores).rank(method="average").to_numpy()
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_attrition_scores_beat_overtime_alone(spark, odd_dir):
    scores = staff_jobs.staff_attrition_model(spark, odd_dir).toPandas()
    assert scores.employee_number.is_unique
    assert scores.attrition_score.between(0, 1).all()
    _, rows = duckdb_rows(odd_dir, "SELECT DISTINCT EmployeeNumber, Attrition, OverTime FROM staff_records WHERE Attrition IS NOT NULL")
    truth = pd.DataFrame(rows, columns=["employee_number", "attrition", "overtime"]).drop_duplicates("employee_number")
    joined = truth.merge(scores, on="employee_number")
    labels = (joined.attrition == "Yes").astype(int).to_numpy()
    model_auc = _auc(joined.attrition_score.to_numpy(), labels)
    overtime_auc = _auc((joined.overtime == "Yes").astype(float).to_numpy(), labels)
    assert model_auc >= overtime_auc


def test_revenue_forecast_extends_the_history(spark, small_dir):
    out = shop_jobs.shop_revenue_forecast(spark, small_dir).toPandas()
    history = out[~out.is_forecast]
    future = out[out.is_forecast]
    assert len(future) == 6 and future.revenue.isna().all() and (future.forecast >= 0).all()
    assert history.month.is_monotonic_increasing and future.month.min() > history.month.max()


def test_revenue_forecast_beats_last_year_on_held_out_months(spark):
    from ledgerlens.plans import shop_models
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    orders = read_raw(spark, data, "shop_orders")
    payments = read_raw(spark, data, "shop_payments")
    out = shop_models.revenue_forecast(orders, payments, horizon=1, holdout=12).toPandas()
    out["month"] = pd.to_datetime(out["month"])
    actual = out.set_index("month")["revenue"]
    held = out[out.is_forecast & out.revenue.notna()]
    assert len(held) == 12
    model_err = np.mean(np.abs(held.forecast - held.revenue) / held.revenue)
    last_year = np.array([actual[m - pd.DateOffset(years=1)] for m in held.month])
    naive_err = np.mean(np.abs(last_year - held.revenue.to_numpy()) / held.revenue.to_numpy())
    assert model_err < naive_err and model_err < 0.15


def test_team_slice_matches_a_direct_count(spark, odd_dir):
    m = league_jobs.matches(spark, odd_dir)
    team = league.busiest_team(m).first().team
    got = league.team_slice(m, team, [2008, 2009, 2010, 2011, 2012]).first()
    rows = m.where(F.col("season").between(2008, 2012)
                   & ((F.col("team1") == team) | (F.col("team2") == team))).collect()
    wins = sum(r.winner == team for r in rows)
    nr = sum(r.winner == "No Result" for r in rows)
    assert (got.matches, got.wins, got.no_results, got.losses) == (len(rows), wins, nr, len(rows) - wins - nr)
    empty = league.team_slice(m, "nobody", [2008]).collect()
    assert [tuple(r) for r in empty] == [("nobody", 0, 0, 0, 0, None)]


def test_sliced_role_rates_with_every_department_equal_role_totals(spark, odd_dir):
    recs = read_raw(spark, odd_dir, "staff_records")
    everyone = [r.Department for r in recs.select("Department").distinct().collect() if r.Department is not None]
    sliced = {r.job_role: r.total for r in staff.sliced_role_rates(recs, everyone).collect()}
    with_nulls = recs.where(F.col("Department").isNotNull())
    ranked = {r.job_role: r.total for r in staff.role_rank(with_nulls).collect()}
    assert sliced == ranked
    assert staff.sliced_role_rates(recs, []).count() == 0


def test_ordered_helpers_equal_native_windows(spark):
    rng = np.random.default_rng(5)
    data = [(int(i), int(v), None if i % 17 == 0 else int(v % 7)) for i, v in enumerate(rng.integers(0, 50, 500))]
    df = spark.createDataFrame(data, "id long, v long, g long")
    native = df.withColumn("cum", F.sum("v").over(Window.orderBy("v", "id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)))
    expect = {r.id: r.cum for r in native.collect()}
    for buckets in (None, 1, 3, 8):
        got = prefix_sum(df, [F.col("v"), F.col("id")], F.col("v"), "cum", buckets)
        assert {r.id: r.cum for r in got.collect()} == expect
        tiles = global_ntile(df, [F.col("v"), F.col("id")], 7, "t", buckets)
        native_t = df.withColumn("t", F.ntile(7).over(Window.orderBy("v", "id")))
        assert {r.id: r.t for r in tiles.collect()} == {r.id: r.t for r in native_t.collect()}


def test_published_tables_replace_earlier_output(spark, odd_dir, small_dir):
    first = retail_jobs.retail_clean_lines(spark, odd_dir).count()
    again = retail_jobs.retail_clean_lines(spark, odd_dir).count()
    assert first == again == read_raw(spark, odd_dir, "store_order_lines").count()
    matches = league_jobs.league_clean_matches(spark, small_dir)
    assert spark.table(league_jobs.MATCHES_TABLE).count() == matches.count()
    dedup = retail_jobs.retail_deduplicate(spark, odd_dir)
    assert dedup.count() == dedup.select("row_id").distinct().count()
