WITH v AS (SELECT Attrition AS attrition, CAST(MonthlyIncome AS DOUBLE) AS v FROM staff_records
           WHERE Attrition IS NOT NULL AND MonthlyIncome IS NOT NULL),
r AS (
  SELECT attrition, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo0,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi0
  FROM v GROUP BY 1
), bins AS (SELECT attrition, lo0, hi0, (hi0 - lo0) / 30 AS w, b FROM r, range(1, 31) t(b))
SELECT bins.attrition, CAST(b AS INTEGER) AS bin, lo0 + (b - 1) * w AS lo, lo0 + b * w AS hi,
       (SELECT count(*) FROM v WHERE v.attrition = bins.attrition
          AND v.v >= lo0 + (b - 1) * w AND (v.v < lo0 + b * w OR (b = 30 AND v.v <= hi0))) AS count
FROM bins ORDER BY 1, 2
