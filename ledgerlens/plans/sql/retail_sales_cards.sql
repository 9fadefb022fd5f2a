WITH t AS (
  SELECT sum(sales) AS s, CAST(sum(sales) * 100 AS HUGEINT) AS n, count(sales) AS c,
         count(DISTINCT order_id) AS total_transactions
  FROM store_order_lines
)
SELECT CAST(s AS DOUBLE) AS total_sales, total_transactions,
       CASE WHEN c <> 0 THEN sign(n) * ((200 * abs(n) + 100 * c) // (200 * c)) / 100 END AS avg_sales
FROM t
