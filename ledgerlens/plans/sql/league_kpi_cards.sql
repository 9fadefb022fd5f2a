WITH m AS (
  SELECT id, season, coalesce(city, 'Unknown') AS city, date, match_type, player_of_match, venue, team1, team2,
         toss_winner, toss_decision, coalesce(winner, 'No Result') AS winner, result, result_margin, super_over
  FROM league_matches
), d AS (
  SELECT dl.*, m.season, m.venue, m.city FROM league_deliveries dl LEFT JOIN m ON dl.match_id = m.id
)
SELECT (SELECT count(*) FROM m) AS total_matches, (SELECT count(DISTINCT season) FROM m) AS seasons,
       (SELECT winner FROM m WHERE winner <> 'No Result' GROUP BY 1 ORDER BY count(*) DESC, winner ASC NULLS FIRST LIMIT 1) AS top_team,
       (SELECT batter FROM d GROUP BY 1 ORDER BY sum(batsman_runs) DESC, batter ASC NULLS FIRST LIMIT 1) AS top_scorer
