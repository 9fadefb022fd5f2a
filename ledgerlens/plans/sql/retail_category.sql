WITH t AS (
  SELECT category, sum(sales) AS s, sum(profit) AS p,
         CAST(sum(sales) * 10000 AS HUGEINT) AS d, CAST(sum(profit) * 10000 AS HUGEINT) AS n
  FROM store_order_lines GROUP BY category
)
SELECT category, CAST(s AS DOUBLE) AS total_sales, CAST(p AS DOUBLE) AS total_profit,
       CASE WHEN d <> 0 THEN sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) / 100 END AS profit_margin
FROM t ORDER BY s DESC
