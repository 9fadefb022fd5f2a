SELECT CAST(month(TRY_CAST(order_date AS DATE)) AS INTEGER) AS month_num,
       ['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'][month(TRY_CAST(order_date AS DATE))] AS month,
       CAST(sum(sales) AS DOUBLE) AS sales
FROM store_order_lines WHERE TRY_CAST(order_date AS DATE) IS NOT NULL GROUP BY 1, 2 ORDER BY 1
