WITH e AS (
    SELECT s.*, d.Department AS department
    FROM staff_employment s LEFT JOIN (SELECT DISTINCT EmployeeNumber, Department FROM staff_records) d
    USING (EmployeeNumber) WHERE ExitDate IS NULL OR ExitDate >= HireDate),
months AS (
    SELECT department, unnest(generate_series(date_trunc('month', min(HireDate))::TIMESTAMP,
           (SELECT greatest(max(HireDate), max(ExitDate)) FROM e)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month
    FROM e GROUP BY 1),
c AS (
    SELECT m.department, m.month,
           count(*) FILTER (HireDate < month AND (ExitDate IS NULL OR ExitDate >= month)) AS headcount_start,
           count(*) FILTER (date_trunc('month', HireDate) = month) AS hires,
           count(*) FILTER (date_trunc('month', ExitDate) = month) AS leavers
    FROM months m JOIN e ON e.department IS NOT DISTINCT FROM m.department GROUP BY ALL)
SELECT *, 100.0 * leavers / nullif((headcount_start + headcount_start + hires - leavers) / 2.0, 0) AS turnover_pct
FROM c
