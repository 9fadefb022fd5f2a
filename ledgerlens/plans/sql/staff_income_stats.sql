WITH g AS (
  SELECT Attrition AS attrition, sum(MonthlyIncome) AS s, count(MonthlyIncome) AS c,
         quantile_cont(MonthlyIncome, 0.5) AS med, min(MonthlyIncome) AS "min", max(MonthlyIncome) AS "max"
  FROM staff_records WHERE Attrition IS NOT NULL GROUP BY 1
)
SELECT attrition,
       CASE WHEN c <> 0 THEN sign(s) * ((200 * abs(CAST(s AS HUGEINT)) + c) // (2 * c)) / 100 END AS mean,
       CAST(round(CAST(med AS DECIMAL(18,4)), 2) AS DOUBLE) AS median, "min", "max"
FROM g
