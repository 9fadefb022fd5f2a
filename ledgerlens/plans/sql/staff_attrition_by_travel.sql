WITH s AS (
  SELECT 'business_travel' AS attribute, BusinessTravel AS value, Attrition FROM staff_records
  UNION ALL SELECT 'marital_status', MaritalStatus, Attrition FROM staff_records
), g AS (
  SELECT attribute, value, count(*) AS total, count(*) FILTER (WHERE Attrition = 'Yes') AS left_count FROM s GROUP BY 1, 2
)
SELECT *, (20000 * left_count + total) // (2 * total) / 100 AS attrition_rate_pct FROM g
