WITH g AS (
  SELECT Department AS department, count(*) AS total, count(*) FILTER (WHERE Attrition = 'Yes') AS left_count
  FROM staff_records  GROUP BY 1
)
SELECT *, (20000 * left_count + total) // (2 * total) / 100 AS attrition_rate_pct FROM g ORDER BY attrition_rate_pct DESC
