WITH d AS (SELECT TRY_CAST(order_date AS DATE) AS d FROM store_order_lines WHERE TRY_CAST(order_date AS DATE) IS NOT NULL)
SELECT DISTINCT CAST(year(d) AS INTEGER) AS order_year, (SELECT min(d) FROM d) AS first_date, (SELECT max(d) FROM d) AS last_date
FROM d ORDER BY 1
