WITH m AS (
  SELECT CAST(date_trunc('month', TRY_CAST(order_date AS DATE)) AS DATE) AS month, sum(sales) AS s
  FROM store_order_lines GROUP BY 1 HAVING month IS NOT NULL
), g AS (
  SELECT month, s, lag(s) OVER (ORDER BY month) AS prev FROM m
), x AS (
  SELECT month, s, CAST((s - prev) * 100 AS HUGEINT) AS n, CAST(prev * 100 AS HUGEINT) AS d
  FROM g WHERE prev IS NOT NULL
)
SELECT month, CAST(s AS DOUBLE) AS total_sales,
       CASE WHEN d <> 0 THEN sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) / 100 END AS growth_pct
FROM x ORDER BY month
