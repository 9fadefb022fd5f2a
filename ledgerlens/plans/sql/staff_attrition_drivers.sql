WITH r AS (SELECT *, (Attrition IS NOT DISTINCT FROM 'Yes')::INT AS leaver FROM staff_records),
numbers AS (
    UNPIVOT (SELECT leaver, COLUMNS(* EXCLUDE (leaver, EmployeeNumber, Attrition, BusinessTravel, Department, EducationField, Gender, JobRole, MaritalStatus, OverTime))::DOUBLE FROM r)
    ON COLUMNS(* EXCLUDE (leaver)) INTO NAME attribute VALUE v),
texts AS (
    UNPIVOT (SELECT leaver, BusinessTravel, Department, EducationField, Gender, JobRole, MaritalStatus, OverTime FROM r)
    ON COLUMNS(* EXCLUDE (leaver)) INTO NAME attribute VALUE v),
means AS (SELECT attribute, v, leaver, avg(leaver) OVER (PARTITION BY attribute, v) AS mean FROM texts)
SELECT attribute, count(*) AS employees,
       CASE WHEN stddev_pop(v) > 0 AND stddev_pop(leaver) > 0 THEN corr(v, leaver) END AS correlation,
       CASE WHEN stddev_pop(v) > 0 AND stddev_pop(leaver) > 0 THEN abs(corr(v, leaver)) END AS strength
FROM numbers GROUP BY 1
UNION ALL
SELECT attribute, count(*), NULL,
       CASE WHEN count(DISTINCT v) > 1 AND stddev_pop(leaver) > 0 THEN stddev_pop(mean) / stddev_pop(leaver) END
FROM means GROUP BY 1
