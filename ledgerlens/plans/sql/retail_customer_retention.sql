WITH a AS (
  SELECT DISTINCT customer_id, market, CAST(year(TRY_CAST(order_date AS DATE)) AS INTEGER) AS order_year
  FROM store_order_lines WHERE TRY_CAST(order_date AS DATE) IS NOT NULL
), g AS (
  SELECT a.market, a.order_year, count(*) AS active_customers,
         count(n.customer_id) AS retained_next_year
  FROM a LEFT JOIN a n ON n.customer_id = a.customer_id AND n.market = a.market AND n.order_year = a.order_year + 1
  WHERE a.order_year < (SELECT max(order_year) FROM a)
  GROUP BY 1, 2
)
SELECT market, order_year, active_customers, retained_next_year,
       (20000 * retained_next_year + active_customers) // (2 * active_customers) / 100 AS retention_pct
FROM g
