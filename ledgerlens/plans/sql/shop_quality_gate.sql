WITH p AS (SELECT *, row_number() OVER (PARTITION BY order_id, payment_sequential) AS copy FROM shop_payments)
SELECT 'unknown customer' AS rule, count(*) AS rows_checked,
       count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM shop_customers)) AS rows_failed FROM shop_orders
UNION ALL SELECT 'no delivery time', count(*),
       count(*) FILTER (order_status = 'delivered' AND order_delivered_customer_date IS NULL) FROM shop_orders
UNION ALL SELECT 'delivered before purchase', count(*),
       count(*) FILTER (order_delivered_customer_date < order_purchase_timestamp) FROM shop_orders
UNION ALL SELECT 'item of unknown order', count(*),
       count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders)) FROM shop_order_items
UNION ALL SELECT 'item of unknown product', count(*),
       count(*) FILTER (product_id NOT IN (SELECT product_id FROM shop_products)) FROM shop_order_items
UNION ALL SELECT 'payment of unknown order', count(*),
       count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders)) FROM p
UNION ALL SELECT 'repeated payment', count(*), count(*) FILTER (copy > 1) FROM p
UNION ALL SELECT 'no category', count(*), count(*) FILTER (product_category_name IS NULL) FROM shop_products
