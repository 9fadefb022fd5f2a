WITH l AS (
    SELECT *, nullif(trim(customer_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '), '') AS name
    FROM (SELECT DISTINCT ON (row_id) * FROM store_order_lines)),
n AS (SELECT customer_id, name, count(*) AS c FROM l WHERE name IS NOT NULL GROUP BY ALL),
latest AS (
    SELECT customer_id, market, region, country, state, city FROM l
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, row_id DESC) = 1)
SELECT t.customer_id,
       (SELECT name FROM n WHERE n.customer_id = t.customer_id ORDER BY c DESC, name LIMIT 1) AS customer_name,
       (SELECT count(*) FROM n WHERE n.customer_id = t.customer_id) AS name_variants,
       market, region, country, state, city,
       first_order_date, last_order_date, orders, total_sales
FROM (SELECT customer_id, min(order_date::DATE) AS first_order_date, max(order_date::DATE) AS last_order_date,
             count(DISTINCT order_id) AS orders, sum(sales)::DOUBLE AS total_sales
      FROM l GROUP BY 1) t JOIN latest USING (customer_id)
