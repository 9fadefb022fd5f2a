WITH m AS (SELECT id, season, team1, team2, coalesce(winner, 'No Result') AS winner FROM league_matches),
teams AS (SELECT team1 AS team FROM m UNION SELECT team2 FROM m UNION SELECT NULL),
seasons AS (SELECT DISTINCT season FROM m UNION SELECT NULL),
held AS (
    SELECT s.season, t.team, m.id, m.winner FROM seasons s, teams t, m
    WHERE (s.season IS NULL OR m.season = s.season) AND (t.team IS NULL OR t.team IN (m.team1, m.team2))),
cards AS (
    SELECT season, team, count(*) AS matches,
           count(*) FILTER (CASE WHEN team IS NULL THEN winner <> 'No Result' ELSE winner = team END) AS wins
    FROM held GROUP BY ALL),
bat AS (
    SELECT season, team, batter, sum(batsman_runs)::BIGINT AS n FROM held JOIN league_deliveries d ON d.match_id = held.id
    WHERE team IS NULL OR batting_team = team GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY season, team ORDER BY n DESC, batter) = 1),
bowl AS (
    SELECT season, team, bowler, count(*) AS n FROM held JOIN league_deliveries d ON d.match_id = held.id
    WHERE (team IS NULL OR bowling_team = team) AND is_wicket = 1 AND dismissal_kind <> 'run out' GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY season, team ORDER BY n DESC, bowler) = 1)
SELECT c.season, c.team, matches, wins, batter AS top_scorer, bat.n AS top_runs, bowler AS top_bowler,
       bowl.n AS top_wickets
FROM cards c
LEFT JOIN bat ON bat.season IS NOT DISTINCT FROM c.season AND bat.team IS NOT DISTINCT FROM c.team
LEFT JOIN bowl ON bowl.season IS NOT DISTINCT FROM c.season AND bowl.team IS NOT DISTINCT FROM c.team
