SELECT sub_category, CAST(sum(sales) AS DOUBLE) AS total_sales, CAST(sum(profit) AS DOUBLE) AS total_profit
FROM store_order_lines GROUP BY sub_category
ORDER BY sum(sales) DESC, sub_category ASC NULLS FIRST LIMIT 10
