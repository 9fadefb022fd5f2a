"""The chance to win a chase: states by hand, accuracy and fairness of the model."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.plans.league_chase import chase_states, chase_win_probability
from ledgerlens.sources.tables import read_raw
from tests.frames import raw


def _ball(inning, over, runs, wicket=0, ball=1, match=1):
    return {"match_id": match, "inning": inning, "over": over, "ball": ball, "total_runs": runs, "is_wicket": wicket,
            "batting_team": "A" if inning == 1 else "B"}


def test_states_before_each_over(spark):
    balls = raw(spark, "league_deliveries", [
        _ball(1, 0, 6), _ball(1, 0, 6), _ball(1, 1, 4, 1), _ball(2, 0, 2, 1), _ball(2, 3, 1, 1), _ball(2, 4, 9),
        _ball(2, 0, 3, match=2)])
    got = {(r.match_id, r.over): (r.side, r.runs_needed, r.wickets_lost) for r in chase_states(balls).collect()}
    assert got == {(1, 0): ("B", 11, 0), (1, 3): ("B", 9, 1), (1, 4): ("B", 8, 2), (2, 0): ("B", 1, 0)}


def test_beats_the_base_rate_on_matches_not_learned_from(spark, small_dir):
    balls, matches = (read_raw(spark, small_dir, t) for t in ("league_deliveries", "league_matches"))
    scored = chase_win_probability(balls, matches)
    sides = balls.where("inning = 2").groupBy("match_id").agg(F.min("batting_team").alias("side"))
    known = (scored.join(sides, "match_id").join(matches.withColumnRenamed("id", "match_id"), "match_id")
             .where("winner is not null").withColumn("won", (F.col("winner") == F.col("side")).cast("double")))
    error, base = known.agg(F.avg((F.col("win_probability") - F.col("won")) ** 2), F.avg("won")).first()
    assert error < 0.9 * base * (1 - base)
    assert scored.where("win_probability is null or win_probability not between 0 and 1").isEmpty()


def test_a_match_does_not_see_its_own_winner(spark, small_dir):
    balls, matches = (read_raw(spark, small_dir, t) for t in ("league_deliveries", "league_matches"))
    one = balls.where("inning = 2").agg(F.min("match_id")).first()[0]
    flipped = matches.withColumn("winner", F.when(F.col("id") == one, F.when(
        F.col("winner") == F.col("team1"), F.col("team2")).otherwise(F.col("team1"))).otherwise(F.col("winner")))
    before, after = ([round(r.win_probability, 6) for r in chase_win_probability(balls, m)
                      .where(F.col("match_id") == one).orderBy("over").collect()] for m in (matches, flipped))
    assert before and before == after


def test_without_winners_the_chance_is_even(spark):
    balls = raw(spark, "league_deliveries", [_ball(1, 0, 6), _ball(2, 0, 2)])
    rows = chase_win_probability(balls, raw(spark, "league_matches", [{"id": 1}])).collect()
    assert [r.win_probability for r in rows] == [0.5]
