WITH clean AS (
  SELECT * FROM shop_orders
  WHERE order_status = 'delivered' AND order_id IS NOT NULL AND customer_id IS NOT NULL
    AND order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL
    AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL
), wide AS (
  SELECT o.*, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
         p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
         i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
         coalesce(pr.product_category_name, 'Unknown') AS product_category_name
  FROM clean o
  LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
  LEFT JOIN shop_payments p ON o.order_id = p.order_id
  LEFT JOIN shop_order_items i ON o.order_id = i.order_id
  LEFT JOIN shop_products pr ON i.product_id = pr.product_id
)
, p AS (
  SELECT customer_unique_id, count(DISTINCT order_id) AS k, coalesce(sum(payment_value), 0) AS s FROM wide GROUP BY 1
), c AS (
  SELECT CASE WHEN k = 1 THEN 'New' ELSE 'Repeat' END AS customer_type, count(*) AS customers, sum(s) AS r FROM p GROUP BY 1
)
SELECT customer_type, customers, CAST(r AS DOUBLE) AS revenue,
       sign(r) * ((2 * abs(CAST(r * 100 AS HUGEINT)) + customers) // (2 * customers)) / 100 AS revenue_per_customer
FROM c
