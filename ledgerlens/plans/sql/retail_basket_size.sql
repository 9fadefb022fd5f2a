WITH o AS (
    SELECT segment, market, order_id, count(*) AS n, count(DISTINCT product_id) AS p, sum(sales) AS s
    FROM store_order_lines GROUP BY ALL)
SELECT segment, market, count(*) AS orders, avg(n) AS avg_lines, avg(p) AS avg_products,
       sum(s)::DOUBLE / count(*) AS avg_sales
FROM o GROUP BY ALL
