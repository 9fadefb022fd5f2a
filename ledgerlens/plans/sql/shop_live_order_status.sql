WITH once AS (SELECT DISTINCT ON (order_id) * FROM shop_orders)
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, order_status, count(*) AS orders
FROM once GROUP BY 1, 2
