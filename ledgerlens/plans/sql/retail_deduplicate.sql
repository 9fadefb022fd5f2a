SELECT DISTINCT row_id,
  nullif(regexp_replace(order_id, '^\s+|\s+$', '', 'g'), '') AS order_id,
  nullif(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '') AS order_date,
  nullif(regexp_replace(ship_date, '^\s+|\s+$', '', 'g'), '') AS ship_date,
  nullif(regexp_replace(ship_mode, '^\s+|\s+$', '', 'g'), '') AS ship_mode,
  nullif(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '') AS customer_id,
  nullif(regexp_replace(customer_name, '^\s+|\s+$', '', 'g'), '') AS customer_name,
  nullif(regexp_replace(segment, '^\s+|\s+$', '', 'g'), '') AS segment,
  nullif(regexp_replace(city, '^\s+|\s+$', '', 'g'), '') AS city,
  nullif(regexp_replace(state, '^\s+|\s+$', '', 'g'), '') AS state,
  nullif(regexp_replace(country, '^\s+|\s+$', '', 'g'), '') AS country,
  nullif(regexp_replace(postal_code, '^\s+|\s+$', '', 'g'), '') AS postal_code,
  nullif(regexp_replace(market, '^\s+|\s+$', '', 'g'), '') AS market,
  nullif(regexp_replace(region, '^\s+|\s+$', '', 'g'), '') AS region,
  nullif(regexp_replace(product_id, '^\s+|\s+$', '', 'g'), '') AS product_id,
  nullif(regexp_replace(category, '^\s+|\s+$', '', 'g'), '') AS category,
  nullif(regexp_replace(sub_category, '^\s+|\s+$', '', 'g'), '') AS sub_category,
  nullif(regexp_replace(product_name, '^\s+|\s+$', '', 'g'), '') AS product_name,
  sales, quantity, discount, profit
FROM store_order_lines
