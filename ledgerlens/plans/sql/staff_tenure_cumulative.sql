WITH g AS (
  SELECT CAST(YearsAtCompany AS INTEGER) AS years_at_company, count(*) AS total,
         count(*) FILTER (WHERE Attrition = 'Yes') AS left_count
  FROM staff_records GROUP BY 1
)
SELECT *, (20000 * left_count + total) // (2 * total) / 100 AS attrition_rate_pct,
       sum(left_count) OVER (ORDER BY years_at_company ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_attrition
FROM g ORDER BY years_at_company ASC NULLS LAST
