WITH o AS (
    SELECT c.customer_state, order_purchase_timestamp::DATE AS bought, order_delivered_customer_date::DATE AS arrived
    FROM shop_orders LEFT JOIN shop_customers c USING (customer_id)
    WHERE order_status NOT IN ('canceled', 'unavailable')
      AND (order_status <> 'delivered' OR order_delivered_customer_date IS NOT NULL)
      AND coalesce(order_delivered_customer_date >= order_purchase_timestamp, true)),
days AS (
    SELECT customer_state, unnest(generate_series(min(bought)::TIMESTAMP,
           (SELECT greatest(max(bought), max(arrived)) FROM o)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day
    FROM o GROUP BY 1)
SELECT d.customer_state, day, count(*) FILTER (bought = day) AS purchased, count(*) FILTER (arrived = day) AS delivered,
       count(*) FILTER (bought <= day AND (arrived IS NULL OR arrived > day)) AS open_orders
FROM days d JOIN o ON o.customer_state IS NOT DISTINCT FROM d.customer_state GROUP BY ALL
