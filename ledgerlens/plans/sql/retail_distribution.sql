WITH long AS (
  SELECT 'sales' AS measure, CAST(sales AS DOUBLE) AS v FROM store_order_lines WHERE sales IS NOT NULL
  UNION ALL SELECT 'profit', CAST(profit AS DOUBLE) FROM store_order_lines WHERE profit IS NOT NULL
), r AS (
  SELECT measure, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo0,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi0
  FROM long GROUP BY measure
), bins AS (
  SELECT measure, lo0, hi0, (hi0 - lo0) / 30 AS w, b FROM r, range(1, 31) t(b)
)
SELECT bins.measure, CAST(b AS INTEGER) AS bin, lo0 + (b - 1) * w AS lo, lo0 + b * w AS hi,
       (SELECT count(*) FROM long l WHERE l.measure = bins.measure
          AND l.v >= lo0 + (b - 1) * w AND (l.v < lo0 + b * w OR (b = 30 AND l.v <= hi0))) AS count
FROM bins ORDER BY 1, 2
