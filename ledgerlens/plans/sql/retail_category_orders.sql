SELECT category, count(DISTINCT order_id) AS total_orders FROM store_order_lines GROUP BY category
