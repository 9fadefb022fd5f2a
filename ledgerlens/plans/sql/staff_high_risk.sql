SELECT EmployeeNumber AS employee_number, Age AS age, Department AS department, JobRole AS job_role,
       MonthlyIncome AS monthly_income, YearsAtCompany AS years_at_company, JobSatisfaction AS job_satisfaction,
       OverTime AS over_time, Attrition AS attrition
FROM staff_records
WHERE OverTime = 'Yes' AND JobSatisfaction <= 2 AND YearsAtCompany <= 3
  AND MonthlyIncome < (SELECT avg(MonthlyIncome) FROM staff_records)
ORDER BY MonthlyIncome
