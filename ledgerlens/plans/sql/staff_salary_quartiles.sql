WITH t AS (
  SELECT *, ntile(4) OVER (ORDER BY MonthlyIncome ASC NULLS LAST, EmployeeNumber ASC NULLS LAST) AS tile FROM staff_records
), g AS (
  SELECT 'Q' || tile AS quartile, min(MonthlyIncome) AS min_salary, max(MonthlyIncome) AS max_salary,
         count(*) AS total, count(*) FILTER (WHERE Attrition = 'Yes') AS left_count
  FROM t GROUP BY 1
)
SELECT *, (20000 * left_count + total) // (2 * total) / 100 AS attrition_rate_pct FROM g ORDER BY quartile
