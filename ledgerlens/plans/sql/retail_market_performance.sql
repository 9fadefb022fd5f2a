SELECT market, CAST(sum(sales) AS DOUBLE) AS total_sales, CAST(sum(profit) AS DOUBLE) AS total_profit
FROM store_order_lines GROUP BY market ORDER BY sum(sales) DESC
