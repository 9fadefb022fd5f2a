WITH o AS (
    SELECT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, order_purchase_timestamp AS t
    FROM shop_orders JOIN shop_customers USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id, order_purchase_timestamp ORDER BY order_id DESC) = 1),
s AS (
    SELECT * FROM o
    QUALIFY row(customer_zip_code_prefix, customer_city, customer_state) IS DISTINCT FROM
            lag(row(customer_zip_code_prefix, customer_city, customer_state)) OVER (PARTITION BY customer_unique_id ORDER BY t))
SELECT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, t AS valid_from,
       lead(t) OVER (PARTITION BY customer_unique_id ORDER BY t) AS valid_to
FROM s
