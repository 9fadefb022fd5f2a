WITH bands(o, age_group, lo, hi) AS (
  VALUES (1, '18-25', 18, 25), (2, '26-35', 25, 35), (3, '36-45', 35, 45), (4, '46-55', 45, 55), (5, '55+', 55, 65)
), g AS (
  SELECT b.o, b.age_group, count(s.Age) AS total, count(s.Age) FILTER (WHERE s.Attrition = 'Yes') AS left_count
  FROM bands b LEFT JOIN staff_records s ON s.Age > b.lo AND s.Age <= b.hi GROUP BY 1, 2
)
SELECT age_group, total, left_count,
       CASE WHEN total <> 0 THEN (20000 * left_count + total) // (2 * total) / 100 END AS attrition_rate_pct
FROM g ORDER BY o
