WITH cols AS (
  SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position, data_type
  FROM information_schema.columns
  WHERE table_name IN ('store_order_lines', 'shop_orders', 'shop_customers', 'shop_order_items', 'shop_payments',
                       'shop_products', 'staff_records', 'league_matches', 'league_deliveries')
), counts AS (
  SELECT 'store_order_lines' AS t, unnest(map_keys(m)) AS c, unnest(map_values(m)) AS nn, r FROM (
    SELECT count(*) AS r, map(['row_id','order_id','order_date','ship_date','ship_mode','customer_id','customer_name','segment','city','state','country','postal_code','market','region','product_id','category','sub_category','product_name','sales','quantity','discount','profit'],
      [count(row_id),count(order_id),count(order_date),count(ship_date),count(ship_mode),count(customer_id),count(customer_name),count(segment),count(city),count(state),count(country),count(postal_code),count(market),count(region),count(product_id),count(category),count(sub_category),count(product_name),count(sales),count(quantity),count(discount),count(profit)]) AS m
    FROM store_order_lines)
  UNION ALL
  SELECT 'shop_orders', unnest(map_keys(m)), unnest(map_values(m)), r FROM (
    SELECT count(*) AS r, map(['order_id','customer_id','order_status','order_purchase_timestamp','order_approved_at','order_delivered_carrier_date','order_delivered_customer_date','order_estimated_delivery_date'],
      [count(order_id),count(customer_id),count(order_status),count(order_purchase_timestamp),count(order_approved_at),count(order_delivered_carrier_date),count(order_delivered_customer_date),count(order_estimated_delivery_date)]) AS m
    FROM shop_orders)
  UNION ALL
  SELECT 'shop_customers', unnest(map_keys(m)), unnest(map_values(m)), r FROM (
    SELECT count(*) AS r, map(['customer_id','customer_unique_id','customer_zip_code_prefix','customer_city','customer_state'],
      [count(customer_id),count(customer_unique_id),count(customer_zip_code_prefix),count(customer_city),count(customer_state)]) AS m
    FROM shop_customers)
  UNION ALL
  SELECT 'shop_order_items', unnest(map_keys(m)), unnest(map_values(m)), r FROM (
    SELECT count(*) AS r, map(['order_id','order_item_id','product_id','seller_id','shipping_limit_date','price','freight_value'],
      [count(order_id),count(order_item_id),count(product_id),count(seller_id),count(shipping_limit_date),count(price),count(freight_value)]) AS m
    FROM shop_order_items)
  UNION ALL
  SELECT 'shop_payments', unnest(map_keys(m)), unnest(map_values(m)), r FROM (
    SELECT count(*) AS r, map(['order_id','payment_sequential','payment_type','payment_installments','payment_value'],
      [count(order_id),count(payment_sequential),count(payment_type),count(payment_installments),count(payment_value)]) AS m
    FROM shop_payments)
  UNION ALL
  SELECT 'shop_products', unnest(map_keys(m)), unnest(map_values(m)), r FROM (
    SELECT count(*) AS r, map(['product_id','product_category_name','product_name_lenght','product_description_lenght','product_photos_qty','product_weight_g','product_length_cm','product_height_cm','product_width_cm'],
      [count(product_id),count(product_category_name),count(product_name_lenght),count(product_description_lenght),count(product_photos_qty),count(product_weight_g),count(product_length_cm),count(product_height_cm),count(product_width_cm)]) AS m
    FROM shop_products)
  UNION ALL
  SELECT 'staff_records', unnest(map_keys(m)), unnest(map_values(m)), r FROM (
    SELECT count(*) AS r, map(['EmployeeNumber','Age','Attrition','BusinessTravel','Department','DistanceFromHome','Education','EducationField','Gender','JobLevel','JobRole','JobSatisfaction','EnvironmentSatisfaction','WorkLifeBalance','MaritalStatus','MonthlyIncome','OverTime','PercentSalaryHike','PerformanceRating','TotalWorkingYears','YearsAtCompany','YearsInCurrentRole','YearsSinceLastPromotion'],
      [count(EmployeeNumber),count(Age),count(Attrition),count(BusinessTravel),count(Department),count(DistanceFromHome),count(Education),count(EducationField),count(Gender),count(JobLevel),count(JobRole),count(JobSatisfaction),count(EnvironmentSatisfaction),count(WorkLifeBalance),count(MaritalStatus),count(MonthlyIncome),count(OverTime),count(PercentSalaryHike),count(PerformanceRating),count(TotalWorkingYears),count(YearsAtCompany),count(YearsInCurrentRole),count(YearsSinceLastPromotion)]) AS m
    FROM staff_records)
  UNION ALL
  SELECT 'league_matches', unnest(map_keys(m)), unnest(map_values(m)), r FROM (
    SELECT count(*) AS r, map(['id','season','city','date','match_type','player_of_match','venue','team1','team2','toss_winner','toss_decision','winner','result','result_margin','target_runs','target_overs','super_over','method','umpire1','umpire2'],
      [count(id),count(season),count(city),count(date),count(match_type),count(player_of_match),count(venue),count(team1),count(team2),count(toss_winner),count(toss_decision),count(winner),count(result),count(result_margin),count(target_runs),count(target_overs),count(super_over),count(method),count(umpire1),count(umpire2)]) AS m
    FROM league_matches)
  UNION ALL
  SELECT 'league_deliveries', unnest(map_keys(m)), unnest(map_values(m)), r FROM (
    SELECT count(*) AS r, map(['match_id','inning','batting_team','bowling_team','over','ball','batter','bowler','non_striker','batsman_runs','extra_runs','total_runs','extras_type','is_wicket','player_dismissed','dismissal_kind','fielder'],
      [count(match_id),count(inning),count(batting_team),count(bowling_team),count(over),count(ball),count(batter),count(bowler),count(non_striker),count(batsman_runs),count(extra_runs),count(total_runs),count(extras_type),count(is_wicket),count(player_dismissed),count(dismissal_kind),count(fielder)]) AS m
    FROM league_deliveries)
)
SELECT counts.t AS table_name, counts.c AS column_name, cols.position,
       CASE cols.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
            WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(cols.data_type) END AS data_type,
       r AS rows, nn AS non_null, r - nn AS nulls
FROM counts JOIN cols ON cols.table_name = counts.t AND cols.column_name = counts.c
ORDER BY 1, 3
