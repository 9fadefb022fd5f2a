WITH m AS (
  SELECT CAST(date_trunc('month', TRY_CAST(order_date AS DATE)) AS DATE) AS month,
         count(DISTINCT customer_id) AS active_customers, CAST(sum(sales) * 100 AS HUGEINT) AS n
  FROM store_order_lines WHERE TRY_CAST(order_date AS DATE) IS NOT NULL GROUP BY 1
)
SELECT month, active_customers,
       sign(n) * ((200 * abs(n) + 100 * active_customers) // (200 * active_customers)) / 100 AS sales_per_customer
FROM m ORDER BY month
