SELECT EmployeeNumber AS employee_number, Age AS age, Attrition AS attrition, BusinessTravel AS business_travel,
       Department AS department, DistanceFromHome AS distance_from_home, Education AS education,
       EducationField AS education_field, Gender AS gender, JobLevel AS job_level, JobRole AS job_role,
       JobSatisfaction AS job_satisfaction, EnvironmentSatisfaction AS environment_satisfaction,
       WorkLifeBalance AS work_life_balance, MaritalStatus AS marital_status, MonthlyIncome AS monthly_income,
       OverTime AS over_time, PercentSalaryHike AS percent_salary_hike, PerformanceRating AS performance_rating,
       TotalWorkingYears AS total_working_years, YearsAtCompany AS years_at_company,
       YearsInCurrentRole AS years_in_current_role, YearsSinceLastPromotion AS years_since_last_promotion,
       CASE WHEN Attrition = 'Yes' THEN 1 ELSE 0 END AS attrition_num
FROM staff_records
