WITH g AS (
  SELECT CASE (CAST(coalesce(OverTime = 'Yes', false) AS INTEGER) + CAST(coalesce(JobSatisfaction <= 2, false) AS INTEGER) + CAST(coalesce(YearsAtCompany <= 3, false) AS INTEGER) + CAST(coalesce(MonthlyIncome < (SELECT avg(MonthlyIncome) FROM staff_records), false) AS INTEGER)) WHEN 4 THEN 'High' WHEN 3 THEN 'Medium' WHEN 2 THEN 'Medium' ELSE 'Low' END AS risk_tier, count(*) AS total, count(*) FILTER (WHERE Attrition = 'Yes') AS left_count
  FROM staff_records  GROUP BY 1
)
SELECT *, (20000 * left_count + total) // (2 * total) / 100 AS attrition_rate_pct FROM g ORDER BY risk_tier
