-- Headline retail figures; ratios are rounded half away from zero using
-- integer arithmetic on exactly scaled sums.
WITH t AS (
  SELECT sum(sales) AS s, sum(profit) AS p,
         CAST(sum(sales) * 10000 AS HUGEINT) AS d, CAST(sum(profit) * 10000 AS HUGEINT) AS n,
         CAST(sum(sales) * 100 AS HUGEINT) AS cents,
         count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers
  FROM store_order_lines
)
SELECT CAST(s AS DOUBLE) AS total_sales, CAST(p AS DOUBLE) AS total_profit,
       CASE WHEN d <> 0 THEN sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) / 100 END AS margin_pct,
       total_orders, total_customers,
       CASE WHEN total_orders <> 0 THEN sign(cents) * ((2 * abs(cents) + total_orders) // (2 * total_orders)) / 100 END AS avg_order_value
FROM t
