"""Cricket league reports over matches and ball-by-ball deliveries.

``clean_matches`` turns the raw match table into the cleaned matches every
report reads, and ``enrich_deliveries`` attaches each ball's season, venue
and city. Names (teams, venues, players) are compared exactly as stored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import flag_equal, round_ratio
from ledgerlens.operators.aggregates import (
    share_of_total,
    sort_small,
    top_k,
    total_of_groups,
    value_counts,
)
from ledgerlens.operators.binning import case_bands
from ledgerlens.operators.relational import drop_columns, share_in_partition

NO_RESULT = "No Result"
DROPPED_MATCH_COLUMNS = ["umpire1", "umpire2", "method", "target_runs", "target_overs"]


def clean_matches(raw: DataFrame) -> DataFrame:
    """Drop officials and targets; a missing winner becomes 'No Result' and a
    missing city 'Unknown'. Everything else is unchanged."""
    return (drop_columns(raw, DROPPED_MATCH_COLUMNS)
            .withColumn("winner", F.coalesce(F.col("winner"), F.lit(NO_RESULT)))
            .withColumn("city", F.coalesce(F.col("city"), F.lit("Unknown"))))


def enrich_deliveries(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Every delivery with its match's season, venue and city (left join on
    ``match_id = id``). The match table is one row per match; AQE broadcasts
    it when its measured size is small and sort-merges it otherwise.

    Match ids are unique; de-duplicating the lookup on the id states that to
    the optimizer, which then removes the join from reports that use none of
    season, venue or city, so those never shuffle the deliveries for it."""
    lookup = (matches.select(F.col("id").alias("_match_id"), "season", "venue", "city")
              .dropDuplicates(["_match_id"]))
    joined = deliveries.join(lookup, deliveries["match_id"] == lookup["_match_id"], "left")
    return joined.drop("_match_id")


# ---------------------------------------------------------------- teams

def team_wins(matches: DataFrame, k: int = 10) -> DataFrame:
    """The k winners with the most wins, no-results left out."""
    wins = (matches.where(F.col("winner") != NO_RESULT).groupBy(F.col("winner").alias("team"))
            .agg(F.count(F.lit(1)).alias("total_wins")))
    return top_k(wins, [F.col("total_wins").desc(), F.col("team").asc_nulls_first()], k)


def win_rate(matches: DataFrame, k: int = 10) -> DataFrame:
    """The k teams with the best rounded win rate over matches played.

    Appearances are both team columns stacked in one scan; both aggregates
    are computed before the (inner) join, so the join sees one row per team.
    """
    sides = matches.select(F.explode(F.array("team1", "team2")).alias("team"))
    played = sides.groupBy("team").agg(F.count(F.lit(1)).alias("total_matches"))
    wins = (matches.where(F.col("winner") != NO_RESULT).groupBy(F.col("winner").alias("team"))
            .agg(F.count(F.lit(1)).alias("total_wins")))
    rates = (played.join(wins, "team")
             .withColumn("win_rate_pct", round_ratio("total_wins", "total_matches")))
    return top_k(rates, [F.col("win_rate_pct").desc(), F.col("team")], k).select(
        "team", "total_matches", "total_wins", "win_rate_pct")


def team_slice(matches: DataFrame, team: str, seasons: Iterable[int]) -> DataFrame:
    """One team's record over the given seasons: one row even with no match."""
    chosen = [int(s) for s in seasons]
    rows = matches.where(F.col("season").isin(chosen) if chosen else F.lit(False))
    rows = rows.where((F.col("team1") == team) | (F.col("team2") == team))
    agg = rows.agg(F.count(F.lit(1)).alias("matches"),
                   F.count_if(F.col("winner") == team).alias("wins"),
                   F.count_if(F.col("winner") == NO_RESULT).alias("no_results"))
    return agg.select(F.lit(team).alias("team"), "matches", "wins",
                      (F.col("matches") - F.col("wins") - F.col("no_results")).alias("losses"),
                      "no_results", round_ratio("wins", "matches").alias("win_rate_pct"))


def team_season_record(matches: DataFrame) -> DataFrame:
    """Every team's record per season: matches, wins, losses, no-results, win rate.

    Both team columns are stacked in one scan; a match counts once for each
    side it names.
    """
    sides = matches.select("season", "winner",
                           F.explode(F.array("team1", "team2")).alias("team"))
    agg = sides.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("winner") == F.col("team")).alias("wins"),
        F.count_if(F.col("winner") == NO_RESULT).alias("no_results"))
    return (agg.withColumn("losses", F.col("matches") - F.col("wins") - F.col("no_results"))
            .withColumn("win_rate_pct", round_ratio("wins", "matches"))
            .transform(sort_small, F.col("season").asc_nulls_last(),
                       F.col("team").asc_nulls_first())
            .select("season", "team", "matches", "wins", "losses", "no_results", "win_rate_pct"))


def busiest_team(matches: DataFrame) -> DataFrame:
    """The team with the most appearances (ties by name) -- a default slice."""
    sides = matches.select(F.explode(F.array("team1", "team2")).alias("team"))
    counts = sides.groupBy("team").count()
    return counts.orderBy(F.col("count").desc(), "team").limit(1).select("team")


def recent_seasons(matches: DataFrame, n: int = 3) -> DataFrame:
    """The n latest seasons present -- a default slice."""
    return matches.select("season").distinct().where(F.col("season").isNotNull()) \
        .orderBy(F.col("season").desc()).limit(n)


# --------------------------------------------------------------- players

def top_batters(deliveries: DataFrame, k: int = 10) -> DataFrame:
    """The k batters with the most runs; every ball row counts as faced."""
    agg = deliveries.groupBy("batter").agg(F.sum("batsman_runs").alias("total_runs"),
                                           F.count(F.lit(1)).alias("balls_faced"))
    top = top_k(agg, [F.col("total_runs").desc(), F.col("batter").asc_nulls_first()], k)
    return top.select("batter", F.col("total_runs").cast("long").alias("total_runs"),
                      "balls_faced", round_ratio("total_runs", "balls_faced").alias("strike_rate"))


def top_bowlers(deliveries: DataFrame, keep_unknown_kind: bool = False, k: int = 10) -> DataFrame:
    """The k bowlers credited with most wickets; run-outs are not credited.

    With ``keep_unknown_kind`` a wicket whose kind is missing is credited too.
    """
    kind = F.col("dismissal_kind")
    credited = (F.col("is_wicket") == 1) & (
        (~kind.eqNullSafe("run out")) if keep_unknown_kind else (kind != "run out"))
    wickets = (deliveries.where(credited).groupBy("bowler")
               .agg(F.count(F.lit(1)).alias("total_wickets")))
    return top_k(wickets, [F.col("total_wickets").desc(), F.col("bowler").asc_nulls_first()], k)


def top_innings(deliveries: DataFrame, k: int = 10) -> DataFrame:
    """The k highest (match, batter) run totals, both innings together."""
    agg = deliveries.groupBy("match_id", "batter").agg(
        F.sum("batsman_runs").cast("long").alias("batsman_runs"))
    return top_k(agg, [F.col("batsman_runs").desc(), F.col("match_id").asc_nulls_first(),
                       F.col("batter").asc_nulls_first()], k)


def bowler_economy(deliveries: DataFrame, min_balls: int = 60) -> DataFrame:
    """Runs conceded per six legal balls and dot-ball share per bowler.

    Byes and leg-byes are not charged to the bowler; wides and no-balls are
    charged but are not legal balls. A dot ball is a legal ball with no run.
    Bowlers with fewer than ``min_balls`` legal balls are left out; the
    most economical come first.
    """
    kind = F.col("extras_type")
    legal = ~F.coalesce(kind.isin("wides", "noballs"), F.lit(False))
    not_charged = F.coalesce(kind.isin("byes", "legbyes"), F.lit(False))
    charged = F.col("total_runs") - F.when(not_charged, F.col("extra_runs")).otherwise(F.lit(0))
    agg = deliveries.groupBy("bowler").agg(
        F.count_if(legal).alias("legal_balls"),
        F.sum(charged).cast("long").alias("runs_conceded"),
        F.count_if(legal & (F.col("total_runs") == 0)).alias("_dots"))
    rated = (agg.where(F.col("legal_balls") >= min_balls)
             .withColumn("economy", round_ratio("runs_conceded", "legal_balls", factor=6))
             .withColumn("dot_ball_pct", round_ratio("_dots", "legal_balls")))
    return rated.orderBy("economy", F.col("bowler").asc_nulls_first()).select(
        "bowler", "legal_balls", "runs_conceded", "economy", "dot_ball_pct")


def player_of_match(matches: DataFrame, k: int = 10) -> DataFrame:
    """The k players with the most player-of-the-match awards."""
    awards = (matches.where(F.col("player_of_match").isNotNull()).groupBy("player_of_match")
              .agg(F.count(F.lit(1)).alias("awards_won")))
    return top_k(awards, [F.col("awards_won").desc(), F.col("player_of_match")], k)


def dismissal_types(deliveries: DataFrame) -> DataFrame:
    """Wickets of known kind per kind, with shares; run-outs included."""
    wickets = deliveries.where((F.col("is_wicket") == 1) & F.col("dismissal_kind").isNotNull())
    return value_counts(wickets, "dismissal_kind", n="total_dismissals", pct="percentage")


# ------------------------------------------------------------------ toss

def toss_by_decision(matches: DataFrame) -> DataFrame:
    """Won/lost share of toss winners per toss decision, no-results excluded.

    The share window runs over the grouped result: one row per (decision,
    outcome), a handful.
    """
    decided = matches.where(F.col("winner") != NO_RESULT)
    result = case_bands([(flag_equal("toss_winner", "winner"), "Won")], "Lost")
    counts = decided.groupBy("toss_decision", result.alias("match_result")).agg(
        F.count(F.lit(1)).alias("total"))
    return (share_in_partition(counts, ["toss_decision"], "total", "percentage")
            .transform(sort_small, F.col("toss_decision").asc_nulls_first(), "match_result"))


def toss_overall(matches: DataFrame) -> DataFrame:
    """How often the toss winner won the match; no-results count as not won."""
    flagged = matches.select(flag_equal("toss_winner", "winner").alias("toss_won_match"))
    counts = flagged.groupBy("toss_won_match").agg(F.count(F.lit(1)).alias("n"))
    return share_of_total(counts, "n", "percentage",
                          total=total_of_groups("n")
                          ).transform(sort_small, "toss_won_match")


def toss_crosstab(matches: DataFrame) -> DataFrame:
    """Per toss decision: matches the toss winner lost and won (0 when none)."""
    won = flag_equal("toss_winner", "winner")
    return (matches.groupBy("toss_decision")
            .agg(F.count_if(~won).alias("lost"), F.count_if(won).alias("won"))
            .transform(sort_small, F.col("toss_decision").asc_nulls_first()))


PHASES = ["powerplay", "middle", "death"]


def phase_scoring(deliveries: DataFrame) -> DataFrame:
    """Runs, wickets and run rate per batting team and innings phase.

    Phases by over (0-based): powerplay 0-5, middle 6-14, death 15 and
    later. Legal balls exclude wides and no-balls; the run rate is runs per
    six legal balls, rounded to 2 places.
    """
    over = F.col("over")
    phase = case_bands([(over <= 5, "powerplay"), (over <= 14, "middle")], "death")
    illegal = F.coalesce(F.col("extras_type").isin("wides", "noballs"), F.lit(False))
    agg = (deliveries.where(over.isNotNull())
           .groupBy("batting_team", phase.alias("phase"))
           .agg(F.sum("total_runs").cast("long").alias("runs"),
                F.count_if(F.col("is_wicket") == 1).alias("wickets"),
                F.count_if(~illegal).alias("legal_balls")))
    order = F.array_position(F.array(*[F.lit(p) for p in PHASES]), F.col("phase"))
    return agg.transform(sort_small, F.col("batting_team").asc_nulls_first(), order).select(
        "batting_team", "phase", "runs", "wickets", "legal_balls",
        round_ratio("runs", "legal_balls", factor=6).alias("run_rate"))


# ---------------------------------------------------------------- venues

def venue_matches(matches: DataFrame, k: int = 10) -> DataFrame:
    """The k venues (as written) hosting the most matches."""
    counts = matches.groupBy("venue").agg(F.count(F.lit(1)).alias("matches_hosted"))
    return top_k(counts, [F.col("matches_hosted").desc(), F.col("venue").asc_nulls_first()], k)


def _match_totals(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("match_id", "venue").agg(F.sum("total_runs").alias("match_total"))


def venue_scoring(deliveries: DataFrame, min_matches: int = 5, k: int = 10) -> DataFrame:
    """Highest rounded mean match total per venue with at least ``min_matches``."""
    per_venue = _match_totals(deliveries).groupBy("venue").agg(
        F.count(F.lit(1)).alias("matches_played"), F.sum("match_total").alias("_s"),
        F.max("match_total").cast("long").alias("highest_score"))
    rated = (per_venue.where(F.col("matches_played") >= min_matches)
             .withColumn("avg_runs_per_match", round_ratio("_s", "matches_played", factor=1)))
    return top_k(rated, [F.col("avg_runs_per_match").desc(), F.col("venue").asc_nulls_first()],
                 k).select("venue", "matches_played", "avg_runs_per_match", "highest_score")


def venue_scoring_all(deliveries: DataFrame, k: int = 10) -> DataFrame:
    """Highest mean match total per venue, no minimum, ranked before rounding."""
    per_venue = (_match_totals(deliveries).where(F.col("venue").isNotNull()).groupBy("venue")
                 .agg(F.sum("match_total").alias("_s"), F.count(F.lit(1)).alias("_n")))
    mean = F.col("_s") / F.col("_n")
    top = top_k(per_venue, [mean.desc(), F.col("venue")], k)
    return top.select("venue", round_ratio("_s", "_n", factor=1).alias("avg_runs_per_match"))


# --------------------------------------------------------------- seasons

def season_trend(deliveries: DataFrame) -> DataFrame:
    """Per season in the deliveries: matches, runs, runs per match, and runs
    accumulated over seasons. The running window covers one row per season."""
    agg = deliveries.groupBy("season").agg(F.count_distinct("match_id").alias("total_matches"),
                                           F.sum("total_runs").cast("long").alias("total_runs"))
    running = Window.orderBy(F.col("season").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (agg.withColumn("avg_runs_per_match",
                           round_ratio("total_runs", "total_matches", factor=1))
            .withColumn("cumulative_runs", F.sum("total_runs").over(running))
            .transform(sort_small, F.col("season").asc_nulls_last()))


def season_average(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Runs per scheduled match per season, matches counted in the match table."""
    runs = (deliveries.where(F.col("season").isNotNull()).groupBy("season")
            .agg(F.sum("total_runs").cast("long").alias("total_runs")))
    played = (matches.where(F.col("season").isNotNull()).groupBy("season")
              .agg(F.count(F.lit(1)).alias("total_matches")))
    both = runs.join(played, "season", "full")
    return both.select("season", "total_runs", "total_matches",
                       round_ratio("total_runs", "total_matches", factor=1)
                       .alias("avg_runs_per_match")).transform(sort_small, "season")


# ------------------------------------------------------------ dashboard

def kpi_cards(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Matches, seasons, the team with most wins and the top run scorer."""
    wins = team_wins(matches, 1).select("team")
    scorer = top_k(deliveries.groupBy("batter").agg(F.sum("batsman_runs").alias("r")),
                   [F.col("r").desc(), F.col("batter").asc_nulls_first()], 1).select("batter")
    return matches.agg(F.count(F.lit(1)).alias("total_matches"),
                       F.count_distinct("season").alias("seasons")).select(
        "total_matches", "seasons", wins.scalar().alias("top_team"),
        scorer.scalar().alias("top_scorer"))
