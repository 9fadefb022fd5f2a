WITH m AS (
  SELECT month(TRY_CAST(order_date AS DATE)) AS month_num, sum(sales) AS s
  FROM store_order_lines WHERE TRY_CAST(order_date AS DATE) IS NOT NULL GROUP BY 1
), r AS (
  SELECT month_num, s,
         row_number() OVER (ORDER BY s DESC, month_num) AS hi,
         row_number() OVER (ORDER BY s ASC, month_num) AS lo
  FROM m
)
SELECT 'peak' AS kind, ['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'][month_num] AS month, CAST(s AS DOUBLE) AS sales FROM r WHERE hi = 1
UNION ALL
SELECT 'dip', ['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'][month_num], CAST(s AS DOUBLE) FROM r WHERE lo = 1
