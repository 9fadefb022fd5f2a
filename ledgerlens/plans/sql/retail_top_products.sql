SELECT product_id, product_name, CAST(sum(sales) AS DOUBLE) AS total_sales
FROM store_order_lines GROUP BY product_id, product_name
ORDER BY sum(sales) DESC, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST LIMIT 5
