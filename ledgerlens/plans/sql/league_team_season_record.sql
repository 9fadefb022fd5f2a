WITH m AS (SELECT season, coalesce(winner, 'No Result') AS winner, team1, team2 FROM league_matches),
s AS (SELECT season, winner, team1 AS team FROM m UNION ALL SELECT season, winner, team2 FROM m),
g AS (
  SELECT season, team, count(*) AS matches, count(*) FILTER (WHERE winner = team) AS wins,
         count(*) FILTER (WHERE winner = 'No Result') AS no_results
  FROM s GROUP BY 1, 2
)
SELECT season, team, matches, wins, matches - wins - no_results AS losses, no_results,
       (20000 * wins + matches) // (2 * matches) / 100 AS win_rate_pct
FROM g ORDER BY season, team
