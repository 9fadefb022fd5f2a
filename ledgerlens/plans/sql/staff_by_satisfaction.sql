WITH g AS (
  SELECT CAST(JobSatisfaction AS INTEGER) AS job_satisfaction, count(*) AS total, count(*) FILTER (WHERE Attrition = 'Yes') AS left_count
  FROM staff_records WHERE JobSatisfaction IS NOT NULL GROUP BY 1
)
SELECT *, (20000 * left_count + total) // (2 * total) / 100 AS attrition_rate_pct FROM g ORDER BY job_satisfaction
