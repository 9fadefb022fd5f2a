SELECT CAST(date_trunc('month', TRY_CAST(order_date AS DATE)) AS DATE) AS month,
       CAST(sum(sales) AS DOUBLE) AS total_sales
FROM store_order_lines GROUP BY 1
ORDER BY (month IS NULL), sum(sales) DESC, month LIMIT 1
