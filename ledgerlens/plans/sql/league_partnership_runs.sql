WITH p AS (
    SELECT match_id, inning, least(batter, non_striker) AS player_1, greatest(batter, non_striker) AS player_2,
           sum(total_runs)::BIGINT AS runs, count(*) AS balls
    FROM league_deliveries GROUP BY ALL)
SELECT *, rank() OVER (ORDER BY runs DESC) AS partnership_rank FROM p
