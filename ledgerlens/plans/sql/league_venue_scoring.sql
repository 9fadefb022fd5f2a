WITH m AS (
  SELECT id, season, coalesce(city, 'Unknown') AS city, date, match_type, player_of_match, venue, team1, team2,
         toss_winner, toss_decision, coalesce(winner, 'No Result') AS winner, result, result_margin, super_over
  FROM league_matches
), d AS (
  SELECT dl.*, m.season, m.venue, m.city FROM league_deliveries dl LEFT JOIN m ON dl.match_id = m.id
)
, t AS (SELECT match_id, venue, sum(total_runs) AS mt FROM d GROUP BY 1, 2),
v AS (SELECT venue, count(*) AS matches_played, sum(mt) AS s, max(mt) AS highest_score FROM t GROUP BY 1),
r AS (SELECT venue, matches_played, sign(s) * ((200 * abs(s) + matches_played) // (2 * matches_played)) / 100 AS avg_runs_per_match,
             highest_score FROM v WHERE matches_played >= 5)
SELECT * FROM r ORDER BY avg_runs_per_match DESC, venue ASC NULLS FIRST LIMIT 10
