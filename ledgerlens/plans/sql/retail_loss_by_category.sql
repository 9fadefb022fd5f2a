SELECT category, count(*) AS loss_orders, CAST(sum(profit) AS DOUBLE) AS total_loss
FROM store_order_lines WHERE profit < 0 GROUP BY category ORDER BY sum(profit)
