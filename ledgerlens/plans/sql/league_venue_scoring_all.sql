WITH m AS (
  SELECT id, season, coalesce(city, 'Unknown') AS city, date, match_type, player_of_match, venue, team1, team2,
         toss_winner, toss_decision, coalesce(winner, 'No Result') AS winner, result, result_margin, super_over
  FROM league_matches
), d AS (
  SELECT dl.*, m.season, m.venue, m.city FROM league_deliveries dl LEFT JOIN m ON dl.match_id = m.id
)
, t AS (SELECT match_id, venue, sum(total_runs) AS mt FROM d GROUP BY 1, 2),
v AS (SELECT venue, sum(mt) AS s, count(*) AS c FROM t WHERE venue IS NOT NULL GROUP BY 1)
SELECT venue, sign(s) * ((200 * abs(s) + c) // (2 * c)) / 100 AS avg_runs_per_match FROM v
ORDER BY s / c DESC, venue LIMIT 10
