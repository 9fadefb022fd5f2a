WITH m AS (
  SELECT id, season, coalesce(city, 'Unknown') AS city, date, match_type, player_of_match, venue, team1, team2,
         toss_winner, toss_decision, coalesce(winner, 'No Result') AS winner, result, result_margin, super_over
  FROM league_matches
), d AS (
  SELECT dl.*, m.season, m.venue, m.city FROM league_deliveries dl LEFT JOIN m ON dl.match_id = m.id
)
, g AS (SELECT season, count(DISTINCT match_id) AS total_matches, sum(total_runs) AS total_runs FROM d GROUP BY 1)
SELECT season, total_matches, total_runs,
       sign(total_runs) * ((200 * abs(total_runs) + total_matches) // (2 * total_matches)) / 100 AS avg_runs_per_match,
       sum(total_runs) OVER (ORDER BY season ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_runs
FROM g ORDER BY season ASC NULLS LAST
