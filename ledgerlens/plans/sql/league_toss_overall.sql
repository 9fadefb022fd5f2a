WITH m AS (
  SELECT id, season, coalesce(city, 'Unknown') AS city, date, match_type, player_of_match, venue, team1, team2,
         toss_winner, toss_decision, coalesce(winner, 'No Result') AS winner, result, result_margin, super_over
  FROM league_matches
)
, c AS (SELECT coalesce(toss_winner = winner, false) AS toss_won_match, count(*) AS n FROM m GROUP BY 1),
t AS (SELECT count(*) AS total FROM m)
SELECT toss_won_match, n, (20000 * n + total) // (2 * total) / 100 AS percentage FROM c, t
