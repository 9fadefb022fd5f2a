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
, g AS (
  SELECT customer_unique_id, coalesce(sum(payment_value), 0) AS s FROM wide
  WHERE customer_unique_id IS NOT NULL GROUP BY 1 ORDER BY s DESC, customer_unique_id LIMIT 10
), t AS (SELECT sum(s) AS top_total FROM g),
a AS (SELECT sum(payment_value) AS total FROM wide),
x AS (SELECT top_total, CAST(top_total * 100 AS HUGEINT) AS n, CAST(total * 100 AS HUGEINT) AS d FROM t, a)
SELECT customer_unique_id, CAST(round(s, 2) AS DOUBLE) AS revenue, CAST(top_total AS DOUBLE) AS top_total,
       CASE WHEN d <> 0 THEN sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) / 100 END AS top_share_pct
FROM g, x
