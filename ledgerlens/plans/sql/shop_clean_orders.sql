SELECT * FROM shop_orders
WHERE order_status = 'delivered' AND order_id IS NOT NULL AND customer_id IS NOT NULL
  AND order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL
  AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
  AND order_estimated_delivery_date IS NOT NULL
