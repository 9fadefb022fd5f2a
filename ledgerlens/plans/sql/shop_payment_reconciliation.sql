WITH i AS (SELECT order_id, sum(price + freight_value) AS charged FROM shop_order_items GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS paid
      FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM shop_payments) GROUP BY 1),
o AS (SELECT DISTINCT order_id, order_status, true AS known FROM shop_orders)
SELECT order_id, order_status, coalesce(charged, 0)::DOUBLE AS items_total, coalesce(paid, 0)::DOUBLE AS paid_total,
       (coalesce(paid, 0) - coalesce(charged, 0))::DOUBLE AS difference,
       CASE WHEN known IS NULL THEN 'unknown order' WHEN charged IS NULL THEN 'no items'
            WHEN paid IS NULL THEN 'no payment' WHEN paid < charged THEN 'underpaid'
            WHEN paid > charged THEN 'overpaid' ELSE 'matched' END AS result
FROM o FULL JOIN i USING (order_id) FULL JOIN p USING (order_id)
