WITH p AS (
    SELECT match_id, batter, sum(batsman_runs) AS runs, any_value(m.date) AS date
    FROM league_deliveries JOIN league_matches m ON m.id = match_id GROUP BY 1, 2)
SELECT p.match_id, p.batter, any_value(p.runs) AS runs, count(e.runs) AS form_matches, avg(e.runs) AS form_runs
FROM p LEFT JOIN LATERAL (
    SELECT runs FROM p q WHERE q.batter = p.batter AND (q.date, q.match_id) < (p.date, p.match_id)
    ORDER BY q.date DESC, q.match_id DESC LIMIT 5) e ON true
GROUP BY 1, 2
