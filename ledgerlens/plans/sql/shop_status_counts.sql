WITH c AS (SELECT order_status, count(*) AS n FROM shop_orders WHERE order_status IS NOT NULL GROUP BY 1),
t AS (SELECT sum(n) AS total FROM c)
SELECT order_status, n, (20000 * n + total) // (2 * total) / 100 AS pct FROM c, t ORDER BY n DESC
