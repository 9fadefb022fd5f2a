WITH paid AS (SELECT order_id, sum(payment_value) AS v FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY 1),
o AS (
    SELECT customer_unique_id AS buyer, date_trunc('month', order_purchase_timestamp)::DATE AS m, coalesce(v, 0) AS v
    FROM shop_orders JOIN shop_customers USING (customer_id) LEFT JOIN paid USING (order_id)
    WHERE order_status = 'delivered' AND order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
      AND order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL
      AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL),
c AS (SELECT buyer, min(m) AS cohort FROM o GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS size FROM c GROUP BY 1),
grid AS (
    SELECT cohort, size, unnest(range(0, datediff('month', cohort, (SELECT max(m) FROM o)) + 1)) AS since FROM sizes)
SELECT g.cohort AS cohort_month, g.since::INT AS months_since, g.size AS cohort_size,
       (SELECT count(DISTINCT buyer) FROM o JOIN c USING (buyer)
        WHERE c.cohort = g.cohort AND datediff('month', c.cohort, m) = g.since) AS active_buyers,
       coalesce((SELECT sum(v) FROM o JOIN c USING (buyer)
                 WHERE c.cohort = g.cohort AND datediff('month', c.cohort, m) = g.since), 0)::DOUBLE AS revenue,
       (SELECT sum(v) FROM o JOIN c USING (buyer)
        WHERE c.cohort = g.cohort AND datediff('month', c.cohort, m) <= g.since)::DOUBLE / g.size AS value_per_buyer
FROM grid g
