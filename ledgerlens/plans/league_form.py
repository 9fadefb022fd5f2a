"""How players and teams stand: batters' recent form, and teams' strength by whom they beat."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import parse_date


def batter_form(deliveries: DataFrame, matches: DataFrame, last: int = 5) -> DataFrame:
    """Runs of every batter in every match, beside their mean over the ``last`` matches before it.

    Balls are summed per match and batter first. What follows is a window over
    one row per match a batter played, in order of date and match id, so no
    match is joined with earlier ones.
    """
    played = deliveries.groupBy("match_id", "batter").agg(F.sum("batsman_runs").alias("runs"))
    dates = matches.select(F.col("id").alias("match_id"), parse_date("date").alias("date")).dropDuplicates(["match_id"])
    earlier = Window.partitionBy("batter").orderBy("date", "match_id").rowsBetween(-last, -1)
    return played.join(dates, "match_id").select(
        "match_id", "batter", "runs", F.count(F.lit(1)).over(earlier).cast("int").alias("form_matches"),
        F.avg("runs").over(earlier).alias("form_runs"))


def solve_strengths(met: np.ndarray, wins: np.ndarray, largest_error: float = 1e-11) -> np.ndarray:
    """Bradley-Terry strengths of teams that ``met`` each other so often and won so often.

    Newton's method on the logarithms. The likelihood is concave, so damped
    steps reach its one maximum. Every team has a further win and loss
    against a team of strength 1.
    """
    level = np.zeros(len(wins))
    while True:
        chance = 1 / (1 + np.exp(level[None, :] - level[:, None]))
        against_one = 1 / (1 + np.exp(-level))
        missing = wins + 1 - (met * chance).sum(1) - 2 * against_one
        if np.abs(missing).max(initial=0) < largest_error * (1 + met.sum()):
            return np.exp(level)
        weight = met * chance * (1 - chance)
        slope = np.diag(weight.sum(1) + 2 * against_one * (1 - against_one)) - weight
        step = np.linalg.solve(slope, missing)
        level = level + step / max(1.0, np.abs(step).max())


def team_strength(matches: DataFrame) -> DataFrame:
    """Bradley-Terry strength of every team per season: wins over strong teams count for more.

    The chance that one team beats another is its share of both strengths. A
    season's strengths are those for which every team's expected wins equal
    its real ones. Matches are first counted per season and pair of teams;
    each season's small table of pairs is then solved on its own.
    """
    sides = F.array(*[F.struct(F.col(a).alias("team"), F.col(b).alias("other"), (F.col("winner") == F.col(a)).cast("int").alias("won"))
                      for a, b in (("team1", "team2"), ("team2", "team1"))])
    games = (matches.where("team1 <> team2 and winner in (team1, team2)").select("season", F.explode(sides).alias("x"))
             .groupBy("season", "x.team", "x.other").agg(F.count(F.lit(1)).alias("met"), F.sum("x.won").alias("won")))

    def solve(season: pd.DataFrame) -> pd.DataFrame:
        table = season.pivot(index="team", columns="other", values="met").fillna(0)
        found = season.groupby("team").agg(matches=("met", "sum"), wins=("won", "sum")).loc[table.index]
        strength = solve_strengths(table[table.index].to_numpy(float), found["wins"].to_numpy(float))
        return found.assign(strength=strength, season=season["season"].iloc[0]).reset_index()[
            ["season", "team", "matches", "wins", "strength"]]

    return games.groupBy("season").applyInPandas(solve, "season int, team string, matches long, wins long, strength double")
