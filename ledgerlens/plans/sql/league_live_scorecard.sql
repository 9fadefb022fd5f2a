WITH once AS (SELECT DISTINCT * FROM league_deliveries)
SELECT match_id, inning, min(batting_team) AS batting_team, sum(total_runs) AS runs, sum(extra_runs) AS extras,
       count(*) FILTER (WHERE is_wicket = 1) AS wickets,
       count(*) FILTER (WHERE extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')) AS legal_balls
FROM once GROUP BY 1, 2
