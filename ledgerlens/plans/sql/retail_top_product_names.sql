SELECT product_name, CAST(round(sum(sales), 2) AS DOUBLE) AS total_sales
FROM store_order_lines WHERE product_name IS NOT NULL GROUP BY product_name
ORDER BY sum(sales) DESC, product_name LIMIT 10
