WITH m AS (
  SELECT id, season, coalesce(city, 'Unknown') AS city, date, match_type, player_of_match, venue, team1, team2,
         toss_winner, toss_decision, coalesce(winner, 'No Result') AS winner, result, result_margin, super_over
  FROM league_matches
)
SELECT * FROM m
