WITH once AS (SELECT DISTINCT ON (row_id) * FROM store_order_lines)
SELECT CAST(order_date AS DATE) AS order_date, market, count(*) AS lines,
       CAST(sum(sales) AS DOUBLE) AS total_sales, CAST(sum(profit) AS DOUBLE) AS total_profit
FROM once GROUP BY 1, 2
