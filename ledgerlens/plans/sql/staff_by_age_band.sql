WITH g AS (
  SELECT CASE WHEN Age < 26 THEN '18-25' WHEN Age BETWEEN 26 AND 35 THEN '26-35' WHEN Age BETWEEN 36 AND 45 THEN '36-45' WHEN Age BETWEEN 46 AND 55 THEN '46-55' ELSE '55+' END AS age_group, count(*) AS total, count(*) FILTER (WHERE Attrition = 'Yes') AS left_count
  FROM staff_records  GROUP BY 1
)
SELECT *, (20000 * left_count + total) // (2 * total) / 100 AS attrition_rate_pct FROM g ORDER BY age_group
