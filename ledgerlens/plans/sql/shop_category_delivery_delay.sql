WITH clean AS (
  SELECT * FROM shop_orders
  WHERE order_status = 'delivered' AND order_id IS NOT NULL AND customer_id IS NOT NULL
    AND order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL
    AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL
), r AS (
  SELECT coalesce(p.product_category_name, 'Unknown') AS product_category_name,
         CAST(trunc(epoch(c.order_delivered_customer_date - c.order_purchase_timestamp) / 86400) AS BIGINT) AS days,
         c.order_delivered_customer_date > c.order_estimated_delivery_date AS late
  FROM shop_order_items i JOIN clean c ON i.order_id = c.order_id
  LEFT JOIN shop_products p ON i.product_id = p.product_id
), g AS (SELECT product_category_name, count(*) AS items, sum(days) AS d, count(*) FILTER (WHERE late) AS l FROM r GROUP BY 1)
SELECT product_category_name, items, sign(d) * ((200 * abs(d) + items) // (2 * items)) / 100 AS avg_delivery_days,
       (20000 * l + items) // (2 * items) / 100 AS late_pct
FROM g
