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
, p AS (SELECT customer_unique_id, sum(payment_value) AS revenue FROM wide GROUP BY 1),
t AS (SELECT CAST(sum(revenue) * 100 AS HUGEINT) AS d FROM p),
c AS (
  SELECT customer_unique_id, revenue,
         CASE WHEN revenue IS NOT NULL THEN CAST((SELECT sum(q.revenue) FROM p q WHERE q.revenue >= p.revenue) * 100 AS HUGEINT) END AS n
  FROM p
)
SELECT customer_unique_id, CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN d <> 0 THEN sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) / 100 END AS cumulative_percentage
FROM c, t ORDER BY revenue DESC NULLS FIRST
