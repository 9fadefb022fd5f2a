WITH r AS (SELECT region, sum(sales) AS s, sum(profit) AS p FROM store_order_lines GROUP BY region),
tot AS (SELECT CAST(sum(sales) * 100 AS HUGEINT) AS d FROM store_order_lines),
x AS (SELECT r.*, CAST(s * 100 AS HUGEINT) AS n, d FROM r, tot)
SELECT region, CAST(s AS DOUBLE) AS total_sales, CAST(p AS DOUBLE) AS total_profit,
       CASE WHEN d <> 0 THEN sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) / 100 END AS sales_pct
FROM x
