WITH m AS (
  SELECT id, season, coalesce(city, 'Unknown') AS city, date, match_type, player_of_match, venue, team1, team2,
         toss_winner, toss_decision, coalesce(winner, 'No Result') AS winner, result, result_margin, super_over
  FROM league_matches
), d AS (
  SELECT dl.*, m.season, m.venue, m.city FROM league_deliveries dl LEFT JOIN m ON dl.match_id = m.id
)
, r AS (SELECT season, sum(total_runs) AS total_runs FROM d WHERE season IS NOT NULL GROUP BY 1),
p AS (SELECT season, count(*) AS total_matches FROM m WHERE season IS NOT NULL GROUP BY 1)
SELECT coalesce(r.season, p.season) AS season, total_runs, total_matches,
       CASE WHEN total_matches <> 0 THEN sign(total_runs) * ((200 * abs(total_runs) + total_matches) // (2 * total_matches)) / 100 END AS avg_runs_per_match
FROM r FULL JOIN p ON r.season = p.season ORDER BY 1
