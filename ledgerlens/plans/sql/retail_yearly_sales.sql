SELECT CAST(year(TRY_CAST(order_date AS DATE)) AS INTEGER) AS order_year, CAST(sum(sales) AS DOUBLE) AS total_sales
FROM store_order_lines GROUP BY 1 ORDER BY 1
