"""Results that are derived anew for touched keys: any order and split of arrivals gives the same table."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from ledgerlens.jobs import live
from ledgerlens.jobs.shop import shop_period_buyers, store_daily_buyers
from ledgerlens.plans import shop_history, shop_periods
from ledgerlens.plans.sql import report_sql
from ledgerlens.streaming.rebuild import apply_portion, current_results
from tests.frames import raw
from tests.helpers import assert_same_rows, duckdb_rows

START = datetime(2024, 1, 1)


def _addresses(spark, rows):
    return spark.createDataFrame(rows, "customer_unique_id string, order_purchase_timestamp timestamp_ntz, order_id string, "
                                       "customer_zip_code_prefix string, customer_city string, customer_state string")


def test_address_history_in_portions(spark):
    """Made-up orders of a few people over four addresses, with late, tied and repeated ones."""
    rng = random.Random(4)
    rows = [(f"p{rng.randrange(6)}", START + timedelta(days=rng.randrange(40)), f"o{i}", str(rng.randrange(2)), "c", str(rng.randrange(2)))
            for i in range(150)]
    want = {}
    for person in sorted({r[0] for r in rows}):
        by_time = {}
        for r in sorted((r for r in rows if r[0] == person), key=lambda r: r[2]):
            by_time[r[1]] = r[3:]
        periods = []
        for at in sorted(by_time):
            if not periods or periods[-1][0] != by_time[at]:
                periods.append((by_time[at], at))
        for (place, at), after in zip(periods, [*periods[1:], None]):
            want[person, at] = (place, after and after[1])
    keys, where = ["customer_unique_id"], tempfile.mkdtemp(prefix="history-")
    portions = [rows[i::5] for i in range(5)]
    schema = shop_history.address_periods(_addresses(spark, [])).schema

    def apply(n, some):
        apply_portion(_addresses(spark, some), n, where, keys, shop_history.address_periods)

    assert current_results(spark, where, keys, schema).count() == 0
    apply(0, [])
    for n, some in enumerate(portions, 1):
        apply(n, some)
        apply(n, some)  # again, as after a stop
    apply(9, portions[2])  # and once more under another number
    found = {(r[0], r["valid_from"]): (tuple(r)[1:4], r["valid_to"]) for r in current_results(spark, where, keys, schema).collect()}
    assert found == want


@pytest.mark.parametrize("job, table", [("shop_live_visits", "events"), ("shop_customer_address_history", "shop_orders")])
def test_files_that_arrive_later_are_taken_in(spark, odd_dir, job, table):
    data = tempfile.mkdtemp(prefix="arrivals-")
    os.makedirs(f"{data}/{table}.parquet")
    os.symlink(f"{odd_dir}/shop_customers.parquet", f"{data}/shop_customers.parquet")
    rows = pq.read_table(f"{odd_dir}/{table}.parquet")
    for i, some in enumerate((rows.slice(3000), rows.slice(0, 2000), rows.slice(1500, 1600))):
        pq.write_table(some, f"{data}/{table}.parquet/part-{i}.parquet")
        result = getattr(live, job)(spark, data)
    columns, want = duckdb_rows(odd_dir, report_sql(job))
    assert_same_rows(result.columns, result.collect(), columns, want, job)


def test_a_late_event_joins_two_visits(spark):
    """Made-up events: pauses of exactly 30 minutes, just over, and across an hour and a midnight."""
    at = lambda *minutes: [(1, START + timedelta(minutes=m), int(m * 10), False) for m in minutes]
    visits = lambda rows: sorted(tuple(r)[1:] for r in shop_history.visits(
        spark.createDataFrame(rows, "user_id long, ts timestamp_ntz, event_id long, purchase boolean")).collect())
    span = lambda a, b, n: (START + timedelta(minutes=a), START + timedelta(minutes=b), n, 0)
    rows = at(-20, 10, 40, 70.1, 130)
    assert visits(rows) == [span(-20, 40, 3), span(70.1, 70.1, 1), span(130, 130, 1)]
    assert visits(rows + at(100.05) + rows) == [span(-20, 40, 3), span(70.1, 130, 3)]
    assert visits([]) == []


def test_period_buyers_come_from_stored_days(spark, small_dir):
    found = shop_period_buyers(spark, small_dir)
    _, want = duckdb_rows(small_dir, """
        WITH o AS (SELECT date_trunc('month', order_purchase_timestamp)::DATE AS m, customer_unique_id AS u
                   FROM shop_orders JOIN shop_customers USING (customer_id)), m AS (SELECT DISTINCT m FROM o)
        SELECT a.m, b.m, count(*), count(DISTINCT u) FROM m a JOIN m b ON a.m <= b.m JOIN o ON o.m BETWEEN a.m AND b.m GROUP BY ALL""")
    rows = {(r["first_month"], r["last_month"]): r for r in found.collect()}
    assert len(rows) == len(want)
    for first, last, orders, buyers in want:
        r = rows[first, last]
        assert r["orders"] == orders and abs(r["buyers"] - buyers) <= max(1, 0.05 * buyers)


def test_storing_a_day_again_changes_nothing(spark):
    """Made-up orders: two people in January, one of them again in March, and a day that gets a further order."""
    where = tempfile.mkdtemp(prefix="days-") + "/buyers"
    people = raw(spark, "shop_customers", [{"customer_id": str(i), "customer_unique_id": p} for i, p in enumerate("abab")])
    orders = lambda *found: raw(spark, "shop_orders", [
        {"order_id": str(i), "customer_id": c, "order_purchase_timestamp": START + timedelta(days=d)} for i, (c, d) in enumerate(found)])
    answer = lambda: sorted((r[0].month, r[1].month, r[2], r[3]) for r in
                            shop_periods.period_buyers(spark.read.parquet(where)).collect())
    january, march = orders(("0", 1), ("1", 2), ("missing", 2)), orders(("2", 70))
    for some in (january, march, january, march):
        store_daily_buyers(spark, where, some, people)
        last = answer()
    assert last == [(1, 1, 2, 2), (1, 3, 3, 2), (3, 3, 1, 1)]
    store_daily_buyers(spark, where, orders(("2", 70), ("3", 70)), people)
    assert answer() == [(1, 1, 2, 2), (1, 3, 4, 2), (3, 3, 2, 2)]
