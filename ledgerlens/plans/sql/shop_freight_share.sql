WITH clean AS (
  SELECT * FROM shop_orders
  WHERE order_status = 'delivered' AND order_id IS NOT NULL AND customer_id IS NOT NULL
    AND order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL
    AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL
), g AS (
  SELECT c.customer_state, coalesce(p.product_category_name, 'Unknown') AS product_category_name,
         count(*) AS items, sum(i.price) AS price, sum(i.freight_value) AS freight
  FROM shop_order_items i JOIN clean o ON i.order_id = o.order_id
  LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
  LEFT JOIN shop_products p ON i.product_id = p.product_id
  GROUP BY 1, 2
), x AS (SELECT *, CAST(freight * 100 AS HUGEINT) AS n, CAST(price * 100 AS HUGEINT) AS d FROM g)
SELECT customer_state, product_category_name, items, CAST(price AS DOUBLE) AS price, CAST(freight AS DOUBLE) AS freight,
       CASE WHEN d <> 0 THEN sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) / 100 END AS freight_pct
FROM x
