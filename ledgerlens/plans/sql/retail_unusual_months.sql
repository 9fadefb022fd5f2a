WITH l AS (SELECT DISTINCT ON (row_id) * FROM store_order_lines),
-- Sales in parts of a cent, so that medians of even counts stay whole.
s AS (SELECT market, category, date_trunc('month', order_date::DATE)::DATE AS month, (sum(sales) * 3200)::BIGINT AS v FROM l GROUP BY ALL),
g AS (
    SELECT p.*, m.month, coalesce(s.v, 0) AS v FROM (SELECT DISTINCT market, category FROM s) p
    CROSS JOIN (SELECT unnest(generate_series(min(month)::TIMESTAMP, max(month)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month FROM s) m
    LEFT JOIN s USING (market, category, month)),
t AS (SELECT *, median(v) OVER (PARTITION BY market, category ORDER BY month ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) AS trend FROM g),
e AS (SELECT *, median(v - trend) OVER (PARTITION BY market, category, month(month)) AS season FROM t),
x AS (
    SELECT *, abs(v - trend - season) AS gap,
           5 * median(abs(v - trend - season)) OVER (PARTITION BY market, category) AS most,
           CASE WHEN count(*) OVER a = 6 AND count(*) OVER b = 6 THEN median(v - season) OVER a - median(v - season) OVER b END AS shift
    FROM e WINDOW a AS (PARTITION BY market, category ORDER BY month ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING),
                  b AS (PARTITION BY market, category ORDER BY month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING))
SELECT market, category, month, v / 3200.0 AS sales, (trend + season) / 3200.0 AS expected, gap > most AS unusual,
       shift / 3200.0 AS shift,
       coalesce(abs(shift) > most AND abs(shift) >= max(abs(shift)) OVER (
           PARTITION BY market, category ORDER BY month ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING), false) AS new_level
FROM x
