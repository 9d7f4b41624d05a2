SELECT year,
    bin(31 - grouping(department_name, location_name, level_name, gender))[2:] AS grain,
    department_name, location_name, level_name, gender,
    sum(headcount_flag)::BIGINT AS employee_months,
    sum(new_hire_flag)::BIGINT AS new_hires,
    sum(termination_flag)::BIGINT AS terminations,
    sum(voluntary_termination_flag)::BIGINT AS voluntary_terminations,
    employee_months / count(DISTINCT snapshot_date) AS avg_monthly_headcount,
    voluntary_terminations * count(DISTINCT snapshot_date) / nullif(employee_months, 0)
        AS voluntary_attrition
FROM ${dated_snapshot}
GROUP BY year, CUBE (department_name, location_name, level_name, gender)
