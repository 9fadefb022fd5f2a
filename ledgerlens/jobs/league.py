"""League jobs over ``league_matches`` and ``league_deliveries``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import league, league_chase, league_form, league_slices
from ledgerlens.sources.publish import publish_table
from ledgerlens.sources.tables import read_raw

MATCHES_TABLE = "league_matches_clean"
DELIVERIES_TABLE = "league_deliveries_enriched"


def matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned matches, planned from the raw table."""
    return league.clean_matches(read_raw(spark, data_dir, "league_matches"))


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched deliveries, planned from the raw tables."""
    return league.enrich_deliveries(read_raw(spark, data_dir, "league_deliveries"),
                                    matches(spark, data_dir))


def league_clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_table(spark, matches(spark, data_dir), MATCHES_TABLE)


def league_enrich_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_table(spark, deliveries(spark, data_dir), DELIVERIES_TABLE,
                         partition_by="season")


def league_team_wins(spark, data_dir):
    return league.team_wins(matches(spark, data_dir))


def league_win_rate(spark, data_dir):
    return league.win_rate(matches(spark, data_dir))


def league_top_batters(spark, data_dir):
    return league.top_batters(deliveries(spark, data_dir))


def league_top_bowlers(spark, data_dir):
    return league.top_bowlers(deliveries(spark, data_dir))


def league_top_bowlers_any_kind(spark, data_dir):
    return league.top_bowlers(deliveries(spark, data_dir), keep_unknown_kind=True)


def league_top_innings(spark, data_dir):
    return league.top_innings(deliveries(spark, data_dir))


def league_toss_by_decision(spark, data_dir):
    return league.toss_by_decision(matches(spark, data_dir))


def league_toss_overall(spark, data_dir):
    return league.toss_overall(matches(spark, data_dir))


def league_toss_crosstab(spark, data_dir):
    return league.toss_crosstab(matches(spark, data_dir))


def league_venue_matches(spark, data_dir):
    return league.venue_matches(matches(spark, data_dir))


def league_venue_scoring(spark, data_dir):
    return league.venue_scoring(deliveries(spark, data_dir))


def league_venue_scoring_all(spark, data_dir):
    return league.venue_scoring_all(deliveries(spark, data_dir))


def league_season_trend(spark, data_dir):
    return league.season_trend(deliveries(spark, data_dir))


def league_season_average(spark, data_dir):
    return league.season_average(deliveries(spark, data_dir), matches(spark, data_dir))


def league_player_of_match(spark, data_dir):
    return league.player_of_match(matches(spark, data_dir))


def league_dismissal_types(spark, data_dir):
    return league.dismissal_types(deliveries(spark, data_dir))


def league_kpi_cards(spark, data_dir):
    return league.kpi_cards(matches(spark, data_dir), deliveries(spark, data_dir))


def league_team_slice(spark: SparkSession, data_dir: str, team: str | None = None,
                      seasons: list[int] | None = None) -> DataFrame:
    """A team's record over some seasons; by default the busiest team's over the three latest.

    Only the chosen team name and season numbers come back to the driver.
    """
    m = matches(spark, data_dir)
    if team is None:
        busiest = league.busiest_team(m).first()
        team = busiest["team"] if busiest else ""
    if seasons is None:
        seasons = [r["season"] for r in league.recent_seasons(m, 3).collect()]
    return league.team_slice(m, team, seasons)


def league_team_season_record(spark, data_dir):
    return league.team_season_record(matches(spark, data_dir))


def league_phase_scoring(spark, data_dir):
    return league.phase_scoring(read_raw(spark, data_dir, "league_deliveries"))


def league_bowler_economy(spark, data_dir):
    return league.bowler_economy(read_raw(spark, data_dir, "league_deliveries"))


def league_partnership_runs(spark, data_dir):
    return league_slices.partnership_runs(read_raw(spark, data_dir, "league_deliveries"))


def league_dashboard_slices(spark, data_dir):
    return league_slices.dashboard_slices(matches(spark, data_dir), read_raw(spark, data_dir, "league_deliveries"))


def league_chase_win_model(spark, data_dir):
    return league_chase.chase_win_probability(read_raw(spark, data_dir, "league_deliveries"),
                                              read_raw(spark, data_dir, "league_matches"))


def league_batter_form(spark, data_dir):
    return league_form.batter_form(read_raw(spark, data_dir, "league_deliveries"), read_raw(spark, data_dir, "league_matches"))


def league_team_strength(spark, data_dir):
    return league_form.team_strength(read_raw(spark, data_dir, "league_matches"))
