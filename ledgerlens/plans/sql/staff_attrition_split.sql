WITH c AS (SELECT Attrition AS attrition, count(*) AS n FROM staff_records WHERE Attrition IS NOT NULL GROUP BY 1),
t AS (SELECT sum(n) AS total FROM c)
SELECT attrition, n, (20000 * n + total) // (2 * total) / 100 AS pct FROM c, t ORDER BY n DESC
