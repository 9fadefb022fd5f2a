WITH d AS (
  SELECT batting_team, CASE WHEN over <= 5 THEN 'powerplay' WHEN over <= 14 THEN 'middle' ELSE 'death' END AS phase,
         total_runs, is_wicket, coalesce(extras_type IN ('wides', 'noballs'), false) AS illegal
  FROM league_deliveries WHERE over IS NOT NULL
), g AS (
  SELECT batting_team, phase, sum(total_runs) AS runs, count(*) FILTER (WHERE is_wicket = 1) AS wickets,
         count(*) FILTER (WHERE NOT illegal) AS legal_balls
  FROM d GROUP BY 1, 2
)
SELECT batting_team, phase, runs, wickets, legal_balls,
       CASE WHEN legal_balls <> 0 THEN sign(runs) * ((1200 * abs(runs) + legal_balls) // (2 * legal_balls)) / 100 END AS run_rate
FROM g
