SELECT region, CAST(sum(profit) AS DOUBLE) AS total_profit FROM store_order_lines GROUP BY region
ORDER BY sum(profit) DESC NULLS FIRST, region ASC NULLS FIRST LIMIT 1
