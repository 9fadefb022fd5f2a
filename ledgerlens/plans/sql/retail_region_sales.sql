SELECT region, CAST(sum(sales) AS DOUBLE) AS total_sales FROM store_order_lines GROUP BY region ORDER BY sum(sales) DESC
