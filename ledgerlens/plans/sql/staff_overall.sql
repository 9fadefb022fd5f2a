WITH t AS (SELECT count(*) AS total_employees, count(*) FILTER (WHERE Attrition = 'Yes') AS employees_left FROM staff_records)
SELECT total_employees, employees_left,
       CASE WHEN total_employees <> 0 THEN (20000 * employees_left + total_employees) // (2 * total_employees) / 100 END AS attrition_rate_pct
FROM t
