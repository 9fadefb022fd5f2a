SELECT customer_id, customer_name, CAST(sum(sales) AS DOUBLE) AS total_sales,
       CASE WHEN sum(sales) > 5000 THEN 'High' WHEN sum(sales) BETWEEN 3000 AND 5000 THEN 'Medium' ELSE 'Low' END AS segment
FROM store_order_lines GROUP BY customer_id, customer_name
