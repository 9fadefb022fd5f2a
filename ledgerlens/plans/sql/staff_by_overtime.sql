WITH g AS (
  SELECT OverTime AS over_time, count(*) AS total_employees, count(*) FILTER (WHERE Attrition = 'Yes') AS left_count,
         sum(MonthlyIncome) AS s, count(MonthlyIncome) AS c
  FROM staff_records GROUP BY 1
)
SELECT over_time, total_employees, left_count,
       (20000 * left_count + total_employees) // (2 * total_employees) / 100 AS attrition_rate_pct,
       CASE WHEN c <> 0 THEN CAST(sign(s) * ((2 * abs(CAST(s AS HUGEINT)) + c) // (2 * c)) AS DOUBLE) END AS avg_monthly_income
FROM g
