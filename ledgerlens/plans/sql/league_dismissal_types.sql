WITH m AS (
  SELECT id, season, coalesce(city, 'Unknown') AS city, date, match_type, player_of_match, venue, team1, team2,
         toss_winner, toss_decision, coalesce(winner, 'No Result') AS winner, result, result_margin, super_over
  FROM league_matches
), d AS (
  SELECT dl.*, m.season, m.venue, m.city FROM league_deliveries dl LEFT JOIN m ON dl.match_id = m.id
)
, c AS (SELECT dismissal_kind, count(*) AS total_dismissals FROM d WHERE is_wicket = 1 AND dismissal_kind IS NOT NULL GROUP BY 1),
t AS (SELECT sum(total_dismissals) AS total FROM c)
SELECT dismissal_kind, total_dismissals, (20000 * total_dismissals + total) // (2 * total) / 100 AS percentage
FROM c, t ORDER BY total_dismissals DESC
