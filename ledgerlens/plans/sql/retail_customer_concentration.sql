WITH top AS (
  SELECT customer_name, sum(sales) AS s FROM store_order_lines WHERE customer_name IS NOT NULL
  GROUP BY customer_name ORDER BY s DESC, customer_name LIMIT 10
), tt AS (SELECT sum(s) AS top_total FROM top),
all_sales AS (SELECT sum(sales) AS total FROM store_order_lines),
x AS (SELECT CAST(top_total * 100 AS HUGEINT) AS n, CAST(total * 100 AS HUGEINT) AS d, top_total FROM tt, all_sales)
SELECT customer_name, CAST(s AS DOUBLE) AS total_sales, CAST(top_total AS DOUBLE) AS top_total,
       CASE WHEN d <> 0 THEN sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) / 100 END AS top_share_pct
FROM top, x
