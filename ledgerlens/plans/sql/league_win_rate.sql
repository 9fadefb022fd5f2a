WITH m AS (
  SELECT id, season, coalesce(city, 'Unknown') AS city, date, match_type, player_of_match, venue, team1, team2,
         toss_winner, toss_decision, coalesce(winner, 'No Result') AS winner, result, result_margin, super_over
  FROM league_matches
)
, p AS (
  SELECT team, count(*) AS total_matches FROM (SELECT team1 AS team FROM m UNION ALL SELECT team2 FROM m) GROUP BY 1
), w AS (SELECT winner AS team, count(*) AS total_wins FROM m WHERE winner <> 'No Result' GROUP BY 1),
r AS (SELECT p.team, total_matches, total_wins, (20000 * total_wins + total_matches) // (2 * total_matches) / 100 AS win_rate_pct
      FROM p JOIN w ON p.team = w.team)
SELECT * FROM r ORDER BY win_rate_pct DESC, team LIMIT 10
