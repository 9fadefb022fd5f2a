WITH g AS (
  SELECT JobRole AS job_role, count(*) AS total, count(*) FILTER (WHERE Attrition = 'Yes') AS left_count
  FROM staff_records GROUP BY 1
), r AS (SELECT *, (20000 * left_count + total) // (2 * total) / 100 AS attrition_rate_pct FROM g)
SELECT *, CAST(rank() OVER (ORDER BY attrition_rate_pct DESC) AS INTEGER) AS attrition_rank FROM r
