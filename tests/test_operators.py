"""Generic operators on small made-up frames."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.aggregates import rate_by, value_counts
from ledgerlens.operators.binning import cut_bins, histogram
from ledgerlens.operators.ordered import exact_quantiles
from ledgerlens.operators.profiling import describe_exact, profile_columns, profile_nulls
from ledgerlens.operators.relational import (
    crosstab,
    drop_columns,
    lag_growth,
    map_values,
    parse_timestamp,
    share_in_partition,
    top_k_share,
)


def test_drop_columns_rejects_unknown_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert drop_columns(df, ["a"]).columns == ["b"]
    with pytest.raises(ValueError):
        drop_columns(df, ["c"])


def test_crosstab_fills_empty_cells(spark):
    df = spark.createDataFrame([("bat", "won"), ("bat", "won"), ("field", "lost")], "d string, r string")
    got = {r.d: (r.lost, r.won) for r in crosstab(df, "d", "r", ["lost", "won"]).collect()}
    assert got == {"bat": (0, 2), "field": (1, 0)}


def test_map_values_and_parse_timestamp(spark):
    df = spark.createDataFrame([(1, "2021-03-04 05:06:07"), (13, "bad")], "m int, t string")
    got = df.select(map_values(F.col("m"), {1: "Jan", 2: "Feb"}).alias("x"),
                    parse_timestamp(F.col("t")).alias("y")).collect()
    assert got[0].x == "Jan" and got[1].x is None
    assert str(got[0].y) == "2021-03-04 05:06:07" and got[1].y is None


def test_shares_growth_and_top_share(spark):
    df = spark.createDataFrame([("a", 1, 30), ("a", 2, 10), ("b", 3, 60)], "g string, o int, v long")
    shares = {r.o: r.pct for r in share_in_partition(df, ["g"], "v", "pct").collect()}
    assert shares == {1: 75.0, 2: 25.0, 3: 100.0}
    growth = {r.o: r.growth_pct for r in lag_growth(df, "o", "v").collect()}
    assert growth == {2: -66.67, 3: 500.0}
    top = top_k_share(df.groupBy("g").agg(F.sum("v").alias("v")), "g", "v", 1).collect()
    assert [(r.g, r.top_total, r.top_share_pct) for r in top] == [("b", 60, 60.0)]


def test_rate_by_and_value_counts(spark):
    df = spark.createDataFrame([("x", "Yes"), ("x", "No"), ("y", None)], "k string, a string")
    rates = {r.k: (r.total, r.left_count, r.attrition_rate_pct)
             for r in rate_by(df, ["k"], F.col("a") == "Yes").collect()}
    assert rates == {"x": (2, 1, 50.0), "y": (1, 0, 0.0)}
    assert [(r.a, r.n, r.pct) for r in value_counts(df, "a").collect()] == [("No", 1, 50.0), ("Yes", 1, 50.0)]


def test_cut_bins_are_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (1.5,), (3.0,), (None,)], "v double")
    got = [r.b for r in df.select(cut_bins(F.col("v"), [0, 1, 2], ["low", "high"]).alias("b")).collect()]
    assert got == [None, "low", "high", None, None]


def test_histogram_counts_add_up_and_single_value_widens(spark):
    df = spark.createDataFrame([("a", 5.0), ("a", 5.0), ("b", 1.0), ("b", 2.0), ("b", None)], "g string, v double")
    rows = histogram(df, "v", 4, by=["g"]).collect()
    per = {}
    for r in rows:
        per.setdefault(r.g, []).append(r)
    first_bin = [r for r in per["a"] if r.bin == 1][0]
    assert sum(r["count"] for r in per["a"]) == 2 and first_bin.lo == 4.5
    assert sum(r["count"] for r in per["b"]) == 2 and [r["count"] for r in sorted(per["b"], key=lambda r: r.bin)] == [1, 0, 0, 1]


def test_exact_quantiles_match_linear_interpolation(spark):
    df = spark.createDataFrame([("a", v) for v in (1, 2, 3, 10)] + [("b", 7)], "g string, v int")
    got = {r.g: (float(r.q0), float(r.q1), float(r.q2))
           for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75], group=["g"]).collect()}
    assert got == {"a": (1.75, 2.5, 4.75), "b": (7.0, 7.0, 7.0)}


def test_profiles(spark):
    df = spark.createDataFrame([(1, ""), (None, None)], "a int, b string")
    got = {r.column_name: (r.position, r.data_type, r.rows, r.non_null, r.nulls)
           for r in profile_columns(df, "t").collect()}
    assert got == {"a": (1, "int", 2, 1, 1), "b": (2, "string", 2, 1, 1)}
    assert {r.column_name for r in profile_nulls(df, only_missing=True).collect()} == {"a", "b"}
    described = describe_exact(spark.createDataFrame([(v,) for v in (1, 2, 3, 10)], "x int"), ["x"]).first()
    assert (described.p25, described.p50, described.p75) == (1.75, 2.5, 4.75)


def test_exact_quantiles_fall_back_for_many_groups(spark, monkeypatch):
    from ledgerlens.operators import ordered
    monkeypatch.setattr(ordered, "MAX_BROADCAST_LOOKUPS", 1)
    df = spark.createDataFrame([("a", v) for v in (1, 2, 3, 10)] + [("b", 7)], "g string, v int")
    got = {r.g: (float(r.q0), float(r.q1)) for r in exact_quantiles(df, "v", [0.25, 0.5], group=["g"]).collect()}
    assert got == {"a": (1.75, 2.5), "b": (7.0, 7.0)}


def test_sliced_report_filters_before_reporting(spark):
    from ledgerlens.operators.relational import sliced_report
    from ledgerlens.plans import league
    from tests.frames import raw
    base = {"venue": "V", "toss_decision": "bat", "match_type": "League", "date": "2020-01-01"}
    matches = league.clean_matches(raw(spark, "league_matches", [
        dict(base, id=1, season=2020, team1="A", team2="B", toss_winner="A", winner="A"),
        dict(base, id=2, season=2021, team1="C", team2="A", toss_winner="C", winner="C"),
        dict(base, id=3, season=2021, team1="B", team2="C", toss_winner="B", winner="B")]))
    wins = sliced_report(league.team_wins, matches, {("team1", "team2"): ["A"], "season": [2021]})
    assert [tuple(r) for r in wins.collect()] == [("C", 1)]
    assert sliced_report(league.team_wins, matches, {"season": []}).count() == 0


def test_ntile_with_fewer_rows_than_tiles(spark):
    from ledgerlens.operators.ordered import global_ntile
    df = spark.createDataFrame([(1,), (2,)], "v int")
    got = sorted((r.v, r.t) for r in global_ntile(df, [F.col("v")], 4, "t").collect())
    assert got == [(1, 1), (2, 2)]


def test_histogram_without_broadcast_gives_the_same_counts(spark, monkeypatch):
    from ledgerlens.operators import binning
    df = spark.createDataFrame([("a", float(v)) for v in range(10)] + [("b", 3.0)], "g string, v double")
    expected = {(r.g, r.bin): r["count"] for r in histogram(df, "v", 5, by=["g"]).collect()}
    monkeypatch.setattr(binning, "MAX_BROADCAST_GROUPS", 0)
    got = {(r.g, r.bin): r["count"] for r in binning.histogram(df, "v", 5, by=["g"]).collect()}
    assert got == expected and sum(got.values()) == 11
