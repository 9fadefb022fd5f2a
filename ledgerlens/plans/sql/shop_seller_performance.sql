WITH clean AS (
  SELECT * FROM shop_orders
  WHERE order_status = 'delivered' AND order_id IS NOT NULL AND customer_id IS NOT NULL
    AND order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL
    AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL
), g AS (
  SELECT i.seller_id, count(*) AS items, count(DISTINCT i.order_id) AS orders, sum(i.price) AS revenue,
         sum(i.freight_value) AS freight,
         count(*) FILTER (WHERE c.order_delivered_carrier_date > i.shipping_limit_date) AS late
  FROM shop_order_items i JOIN clean c ON i.order_id = c.order_id GROUP BY 1
)
SELECT seller_id, items, orders, CAST(revenue AS DOUBLE) AS revenue, CAST(freight AS DOUBLE) AS freight,
       (20000 * late + items) // (2 * items) / 100 AS late_shipment_pct
FROM g ORDER BY revenue DESC
