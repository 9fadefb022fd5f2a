SELECT 'detail' AS level, segment, region, CAST(sum(sales) AS DOUBLE) AS total_sales FROM store_order_lines GROUP BY segment, region
UNION ALL
SELECT 'segment', segment, NULL, CAST(sum(sales) AS DOUBLE) FROM store_order_lines GROUP BY segment
UNION ALL
SELECT 'total', NULL, NULL, CAST(sum(sales) AS DOUBLE) FROM store_order_lines
