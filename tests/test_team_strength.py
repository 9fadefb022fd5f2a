"""Team strengths fulfil their equation and don't depend on which side a team is listed on."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.jobs.league import league_team_strength
from ledgerlens.plans.league_form import solve_strengths, team_strength
from ledgerlens.sources.tables import read_raw


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_expected_wins_equal_real_ones(spark, request, folder):
    data = request.getfixturevalue(folder)
    matches = read_raw(spark, data, "league_matches")
    found = {(r["season"], r["team"]): r for r in league_team_strength(spark, data).collect()}
    expected = {k: 2 * r["strength"] / (r["strength"] + 1) for k, r in found.items()}
    played, won = dict.fromkeys(found, 0), dict.fromkeys(found, 0)
    for m in matches.where("team1 <> team2 and winner in (team1, team2)").collect():
        for a, b in ((m["team1"], m["team2"]), (m["team2"], m["team1"])):
            mine, other = (found[m["season"], t]["strength"] for t in (a, b))
            expected[m["season"], a] += mine / (mine + other)
            played[m["season"], a] += 1
            won[m["season"], a] += m["winner"] == a
    assert {k: (r["matches"], r["wins"]) for k, r in found.items()} == {k: (played[k], won[k]) for k in found}
    assert all(abs(expected[k] - won[k] - 1) < 1e-6 for k in found)
    swapped = team_strength(matches.select("season", "winner", F.col("team1").alias("team2"), F.col("team2").alias("team1")))
    assert all(abs(r["strength"] - found[r["season"], r["team"]]["strength"]) < 1e-6 for r in swapped.collect())


def test_unbeaten_and_winless_teams():
    """Made-up seasons: one match, and one team that beats all others thousands of times."""
    assert np.allclose(solve_strengths(np.array([[0.0, 1], [1, 0]]), np.array([1.0, 0])), [1.69562077, 0.58975451])
    met = 3000.0 * (1 - np.eye(8))
    wins = np.array([21000.0, *[9000] * 7])
    strength = solve_strengths(met, wins)
    sides = (met * strength[:, None] / (strength[:, None] + strength)).sum(1) + 2 * strength / (strength + 1)
    assert np.abs(sides - wins - 1).max() < 1e-6
