WITH g AS (
  SELECT bowler,
         count(*) FILTER (WHERE extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')) AS legal_balls,
         sum(total_runs - CASE WHEN extras_type IN ('byes', 'legbyes') THEN extra_runs ELSE 0 END) AS runs_conceded,
         count(*) FILTER (WHERE (extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')) AND total_runs = 0) AS dots
  FROM league_deliveries GROUP BY 1
)
SELECT bowler, legal_balls, runs_conceded,
       sign(runs_conceded) * ((1200 * abs(runs_conceded) + legal_balls) // (2 * legal_balls)) / 100 AS economy,
       (20000 * dots + legal_balls) // (2 * legal_balls) / 100 AS dot_ball_pct
FROM g WHERE legal_balls >= 60 ORDER BY economy
