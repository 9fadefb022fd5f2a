WITH t AS (
  SELECT count(*) FILTER (WHERE profit < 0) AS loss_count, count(*) AS rows_all,
         sum(profit) FILTER (WHERE profit < 0) AS total
  FROM store_order_lines
), x AS (SELECT *, CAST(total * 10000 AS HUGEINT) AS n FROM t)
SELECT loss_count,
       CASE WHEN rows_all <> 0 THEN (20000 * loss_count + rows_all) // (2 * rows_all) / 100 END AS loss_pct,
       CAST(total AS DOUBLE) AS total_loss,
       CASE WHEN loss_count <> 0 THEN sign(n) * ((200 * abs(n) + 10000 * loss_count) // (20000 * loss_count)) / 100 END AS avg_loss
FROM x
