"""League reports for every partnership and for every choice of the dashboard's filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.plans.league import NO_RESULT


def partnership_runs(deliveries: DataFrame) -> DataFrame:
    """Runs and balls of every batting pair in every innings, ranked over all of them.

    Ranks come from the number of partnerships per run total: there are only
    as many totals as a pair can score runs, however many matches there are.
    """
    pairs = deliveries.groupBy("match_id", "inning", F.least("batter", "non_striker").alias("player_1"),
                               F.greatest("batter", "non_striker").alias("player_2")).agg(
        F.sum("total_runs").alias("runs"), F.count(F.lit(1)).alias("balls"))
    above = Window.orderBy(F.col("runs").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (pairs.groupBy("runs").agg(F.count(F.lit(1)).alias("n"))
             .select("runs", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).alias("partnership_rank")))
    return pairs.join(ranks, "runs").select("match_id", "inning", "player_1", "player_2", "runs", "balls",
                                            "partnership_rank")


def _leader(deliveries: DataFrame, matches: DataFrame, team: str, player: str, points: Column,
            name: str, total: str) -> DataFrame:
    """Per slice the player with the most points and that number, ties by name.

    Balls are added up per match before the join, and per season and team
    before they are repeated for the slices that hold them.
    """
    per_match = (deliveries.groupBy("match_id", F.col(team).alias("side"), F.col(player).alias("player"))
                 .agg(F.sum(points).alias("points")).where("points is not null"))
    games = matches.select(F.col("id").alias("match_id"), "season", "team1", "team2")
    side = F.when(F.col("side").isin(F.col("team1"), F.col("team2")), F.col("side"))
    cells = (per_match.join(games, "match_id").groupBy("season", side.alias("side"), "player")
             .agg(F.sum("points").alias("points")))
    slices = (cells.withColumn("season", F.explode(F.array("season", F.lit(None))))
              .withColumn("team", F.explode(F.array_distinct(F.array("side", F.lit(None)))))
              .groupBy("season", "team", "player").agg(F.sum("points").alias("points")))
    best = F.min(F.struct((-F.col("points")).alias("minus"), "player"))
    return slices.groupBy("season", "team").agg(best.alias("best")).select(
        "season", "team", F.col("best.player").alias(name), (-F.col("best.minus")).alias(total))


def dashboard_slices(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Match, win, top scorer and top bowler cards for each season and team, and for all of them.

    ``season`` or ``team`` is NULL where the filter is open. ``matches`` are
    the cleaned ones. A team's players count only for the team itself.
    """
    won = F.when(F.col("team").isNull(), F.col("winner") != NO_RESULT).otherwise(F.col("winner") == F.col("team"))
    cards = (matches.select("winner", F.explode(F.array("season", F.lit(None))).alias("season"), "team1", "team2")
             .withColumn("team", F.explode(F.array_distinct(F.array("team1", "team2", F.lit(None)))))
             .groupBy("season", "team").agg(F.count(F.lit(1)).alias("matches"), F.count_if(won).alias("wins")))
    credited = F.when((F.col("is_wicket") == 1) & (F.col("dismissal_kind") != "run out"), 1)
    for leader in (_leader(deliveries, matches, "batting_team", "batter", F.col("batsman_runs"),
                           "top_scorer", "top_runs"),
                   _leader(deliveries, matches, "bowling_team", "bowler", credited, "top_bowler", "top_wickets")):
        same = cards["season"].eqNullSafe(leader["season"]) & cards["team"].eqNullSafe(leader["team"])
        cards = cards.join(leader, same, "left").drop(leader["season"], leader["team"])
    return cards
