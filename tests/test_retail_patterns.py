"""Purchase sequences, customers stored twice and unusual months against plain versions. All rows are made up."""

from __future__ import annotations

import random
from itertools import product

from pyspark.sql import functions as F

from ledgerlens.jobs.retail import retail_purchase_sequences
from ledgerlens.plans.retail_patterns import duplicate_customers, purchase_sequences, unusual_months
from ledgerlens.sources.tables import read_raw
from tests.frames import raw


def follows(days: list[tuple[str, str]], wanted: tuple) -> bool:
    """Whether the purchases (day, sub-category) have ``wanted`` on ever later days."""
    last = ""
    for entry in wanted:
        last = min((day for day, what in days if what == entry and day > last), default=None)
        if last is None:
            return False
    return True


def all_sequences(customers: dict, share: float) -> dict:
    """Every list up to the longest that enough customers follow, tried one by one."""
    kinds, found, length = sorted({what for days in customers.values() for _, what in days}), {(): None}, 0
    while True:
        length += 1
        tried = {w: sum(follows(days, w) for days in customers.values()) for w in product(kinds, repeat=length) if w[:-1] in found}
        new = {w: n for w, n in tried.items() if n >= share * len(customers)}
        if not new:
            return {w: n for w, n in found.items() if w}
        found |= new


def check_sequences(lines, result, share: float) -> None:
    customers: dict = {}
    for r in lines.select("customer_id", "order_date", "sub_category").distinct().collect():
        customers.setdefault(r[0], []).append((r[1], r[2]))
    want = all_sequences(customers, share)
    got = {tuple(r["sequence"]): r for r in result.collect()}
    assert {w: r["customers"] for w, r in got.items()} == want
    assert all(r["next_share"] == (want[w] / want[w[:-1]] if len(w) > 1 else None) for w, r in got.items())


def test_purchase_sequences(spark, small_dir):
    rng = random.Random(2)
    rows = [{"customer_id": f"c{rng.randrange(12)}", "order_date": f"2024-01-{rng.randrange(10, 18)}", "sub_category": rng.choice("abc")}
            for _ in range(90)]
    lines = raw(spark, "store_order_lines", rows + rows[:20])
    check_sequences(lines, purchase_sequences(lines, 0.5), 0.5)
    check_sequences(read_raw(spark, small_dir, "store_order_lines"), retail_purchase_sequences(spark, small_dir), 0.1)
    assert purchase_sequences(lines.limit(0)).count() == 0


def test_purchase_sequences_with_missing_values(spark):
    """Lines without a customer count as one more customer of single entries, and in no longer list. Bad dates lead nowhere."""
    rows = [("a", "x", "2024-01-01"), ("a", "y", "2024-01-02"), ("b", "x", "2024-01-01"), ("b", "y", "2024-01-03"), ("b", None, "2024-01-04"),
            (None, "x", "2024-01-01"), (None, "y", "2024-01-02"), ("c", "y", "soon"), ("c", "x", None), ("a", "x", "2024-01-01")]
    lines = spark.createDataFrame(rows, "customer_id string, sub_category string, order_date string")
    assert sorted(map(tuple, purchase_sequences(lines, 0.5).collect())) == [(["x"], 4, None), (["x", "y"], 2, 0.5), (["y"], 4, None)]


def test_purchase_sequences_read_the_lines_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(customer):
        read.add(1)
        return customer

    lines = spark.range(60).selectExpr("cast(id % 7 as string) customer_id", "cast(id % 3 as string) sub_category",
                                       "cast(date_add(date'2024-01-01', cast(id as int)) as string) order_date")
    found = purchase_sequences(lines.withColumn("customer_id", F.udf(seen, "string")("customer_id")), 0.9)
    assert found.count() > 3 and read.value == 60


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_duplicate_customers(spark):
    names = ["Ann Lee", "ann  lee", "Anne Leigh", "An Le", "Bo", "B", "João", "Joao", "J\U0001d4d0o", "Ann\tLee", "nna Lee", "Xu", None, "Maria Lopez", "Mario Lopes"]
    rng = random.Random(7)
    people = [(f"C{i:02}", n, "x", rng.choice("st")) for i, n in enumerate(names * 3)]
    found = duplicate_customers(spark.createDataFrame(people, "customer_id string, customer_name string, country string, state string"))
    plain = {p: " ".join(p.lower().split()) for p in names if p}
    want = {(a[0], b[0], a[1], b[1], edits(plain[a[1]], plain[b[1]])) for a in people for b in people
            if a[0] < b[0] and a[1] and b[1] and a[3] == b[3] and edits(plain[a[1]], plain[b[1]]) <= 2}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want


def test_shortened_names_are_never_sent_whole_to_every_task(spark):
    """Names are small, but not all their shortened forms: those are shuffled, so that no process holds them all."""
    people = spark.range(1000).selectExpr("cast(id as string) customer_id", "substr(sha1(cast(id div 2 as string)), 1, 12 - id % 2) customer_name",
                                          "'x' country", "'s' state")
    found = duplicate_customers(people)
    assert len(found.collect()) == 500
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    depth = [len(line) - len(line.lstrip(" :+-*")) for line in plan]
    made = [i for i, line in enumerate(plan) if "Generate explode" in line]
    assert made
    for i in made:
        sent = next(j for j in range(i, -1, -1) if depth[j] < depth[i] and "Exchange" in plan[j])
        assert "BroadcastExchange" not in plan[sent]


def test_names_are_shortened_and_shuffled_once(spark):
    """Ids may repeat, and customers without a name or state have no partner."""
    people = [("1", "Ann", "s"), ("1", "Ann", "s"), ("2", "Anne", "s"), ("3", "Ann", None), ("4", "Anna", None), ("5", None, "s"), ("6", "", "s"), ("7", "Bo", "s")]
    found = duplicate_customers(spark.createDataFrame(people, "customer_id string, customer_name string, state string").withColumn("country", F.lit("x")))
    assert sorted((r.customer_a, r.customer_b, r.edits) for r in found.collect()) == [("1", "2", 1), ("1", "2", 1), ("6", "7", 2)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("xxhash64(") == 1


def test_an_odd_month_and_a_new_level(spark):
    """Five level years with one month ten times as high, and sales that double in the last two years."""
    rows = [{"row_id": y * 12 + m, "market": "M", "category": "c", "order_date": f"{2019 + y}-{m:02}-15",
             "sales": (100 + m + (y * 7 + m * 5) % 4) * (10 if (y, m) == (2, 6) else 1) + (300 if y > 2 else 0)} for y in range(5) for m in range(1, 13)]
    lines = raw(spark, "store_order_lines", []).schema
    table = spark.createDataFrame(rows, "row_id long, market string, category string, order_date string, sales int").withColumn(
        "sales", F.col("sales").cast(lines["sales"].dataType))
    found = unusual_months(table.union(table)).collect()
    months = lambda flag: [f"{r['month']:%Y-%m}" for r in sorted(found, key=lambda r: r["month"]) if r[flag]]
    assert len(found) == 60 and "2021-06" in months("unusual")
    assert months("new_level") == ["2022-01"]
