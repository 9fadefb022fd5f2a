WITH e AS (
    SELECT s.*, d.Department AS department
    FROM staff_employment s LEFT JOIN (SELECT DISTINCT EmployeeNumber, Department FROM staff_records) d
    USING (EmployeeNumber) WHERE ExitDate IS NULL OR ExitDate >= HireDate),
s AS (
    SELECT department, ExitDate IS NOT NULL AS gone,
           coalesce(ExitDate, (SELECT greatest(max(HireDate), max(ExitDate)) FROM e)) - HireDate AS days FROM e),
c AS (
    SELECT a.department, a.days, count(*) AS at_risk, count(*) FILTER (b.gone AND b.days = a.days) AS leavers
    FROM (SELECT DISTINCT department, days FROM s WHERE gone) a
    JOIN s b ON b.department IS NOT DISTINCT FROM a.department AND b.days >= a.days GROUP BY ALL)
SELECT department, days AS service_days, at_risk, leavers,
       (SELECT product(1 - b.leavers / b.at_risk) FROM c b
        WHERE b.department IS NOT DISTINCT FROM c.department AND b.days <= c.days) AS survival
FROM c
