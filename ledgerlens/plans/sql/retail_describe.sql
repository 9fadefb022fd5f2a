WITH long AS (
  SELECT 'sales' AS "column", 1 AS o, CAST(sales AS DECIMAL(18,4)) AS v FROM store_order_lines
  UNION ALL SELECT 'profit', 2, CAST(profit AS DECIMAL(18,4)) FROM store_order_lines
  UNION ALL SELECT 'discount', 3, CAST(discount AS DECIMAL(18,4)) FROM store_order_lines
  UNION ALL SELECT 'quantity', 4, CAST(quantity AS DECIMAL(18,4)) FROM store_order_lines
), s AS (
  SELECT "column", o, count(v) AS c, CAST(sum(v) * 10000 AS HUGEINT) AS n, stddev_samp(CAST(v AS DOUBLE)) AS sd,
         min(v) AS mn, max(v) AS mx, quantile_cont(CAST(v AS DOUBLE), [0.25, 0.5, 0.75]) AS q
  FROM long GROUP BY 1, 2
)
SELECT "column", c AS count,
       CASE WHEN c <> 0 THEN sign(n) * ((200 * abs(n) + 10000 * c) // (20000 * c)) / 100 END AS mean,
       round(sd, 2) AS std, CAST(round(mn, 2) AS DOUBLE) AS min,
       round(q[1], 2) AS p25, round(q[2], 2) AS p50, round(q[3], 2) AS p75, CAST(round(mx, 2) AS DOUBLE) AS max
FROM s ORDER BY o
