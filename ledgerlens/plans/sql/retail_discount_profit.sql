WITH t AS (
  SELECT discount, count(*) AS n, sum(profit) AS p, CAST(sum(profit) * 10000 AS HUGEINT) AS pn, count(profit) AS c
  FROM store_order_lines GROUP BY discount
)
SELECT CAST(discount AS DOUBLE) AS discount, n, CAST(p AS DOUBLE) AS total_profit,
       CASE WHEN c <> 0 THEN sign(pn) * ((200 * abs(pn) + 10000 * c) // (20000 * c)) / 100 END AS avg_profit
FROM t ORDER BY discount
