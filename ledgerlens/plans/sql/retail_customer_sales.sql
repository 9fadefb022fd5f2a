SELECT customer_id, customer_name, CAST(sum(sales) AS DOUBLE) AS total_sales
FROM store_order_lines GROUP BY customer_id, customer_name ORDER BY sum(sales) DESC
