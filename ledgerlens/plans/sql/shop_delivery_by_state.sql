WITH clean AS (
  SELECT * FROM shop_orders
  WHERE order_status = 'delivered' AND order_id IS NOT NULL AND customer_id IS NOT NULL
    AND order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL
    AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL
), o AS (
  SELECT o.*, c.customer_state FROM clean o JOIN shop_customers c ON o.customer_id = c.customer_id
  WHERE c.customer_state IS NOT NULL
), g AS (
  SELECT customer_state, count(DISTINCT order_id) AS delivered_orders, count(*) AS n,
         count(*) FILTER (WHERE order_delivered_customer_date <= order_estimated_delivery_date) AS on_time,
         sum(CAST(trunc(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400) AS BIGINT)) AS days
  FROM o GROUP BY 1
)
SELECT customer_state, delivered_orders, (20000 * on_time + n) // (2 * n) / 100 AS on_time_pct,
       sign(days) * ((200 * abs(days) + n) // (2 * n)) / 100 AS avg_delivery_days
FROM g ORDER BY delivered_orders DESC
