WITH m AS (
  SELECT id, season, coalesce(city, 'Unknown') AS city, date, match_type, player_of_match, venue, team1, team2,
         toss_winner, toss_decision, coalesce(winner, 'No Result') AS winner, result, result_margin, super_over
  FROM league_matches
)
, c AS (
  SELECT toss_decision, CASE WHEN toss_winner = winner THEN 'Won' ELSE 'Lost' END AS match_result, count(*) AS total
  FROM m WHERE winner <> 'No Result' GROUP BY 1, 2
)
SELECT *, (20000 * total + sum(total) OVER (PARTITION BY toss_decision)) // (2 * sum(total) OVER (PARTITION BY toss_decision)) / 100 AS percentage
FROM c ORDER BY toss_decision, match_result
