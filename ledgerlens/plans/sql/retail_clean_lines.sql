SELECT row_id, order_id, CAST(order_date AS DATE) AS order_date, CAST(ship_date AS DATE) AS ship_date, ship_mode,
       customer_id, customer_name, segment, city, state, country, market, region, product_id, category,
       sub_category, product_name, sales, quantity, discount, profit,
       CAST(year(CAST(order_date AS DATE)) AS INTEGER) AS order_year,
       CAST(month(CAST(order_date AS DATE)) AS INTEGER) AS order_month_num,
       monthname(CAST(order_date AS DATE)) AS order_month_name
FROM store_order_lines
