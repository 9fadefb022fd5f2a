WITH d AS (
  SELECT ship_mode, TRY_CAST(ship_date AS DATE) - TRY_CAST(order_date AS DATE) AS delay
  FROM store_order_lines WHERE TRY_CAST(order_date AS DATE) IS NOT NULL AND TRY_CAST(ship_date AS DATE) IS NOT NULL
), g AS (SELECT ship_mode, count(*) AS lines, sum(delay) AS s, max(delay) AS max_delay_days FROM d GROUP BY 1)
SELECT ship_mode, lines, sign(s) * ((200 * abs(s) + lines) // (2 * lines)) / 100 AS avg_delay_days,
       CAST(max_delay_days AS INTEGER) AS max_delay_days
FROM g ORDER BY ship_mode
