SELECT employee_id, full_date AS snapshot_date,
    department AS department_name, location AS location_name, job_level AS level_name,
    if(termination_date <= full_date, 0, 1) AS headcount_flag,
    if(last_day(hire_date) = full_date, 1, 0) AS new_hire_flag,
    if(last_day(termination_date) = full_date, 1, 0) AS termination_flag,
    if(starts_with(termination_reason, 'Voluntary'), termination_flag, 0)
        AS voluntary_termination_flag,
    (least(termination_date, full_date) - hire_date)::INTEGER AS tenure_days
FROM ${silver_employees}
JOIN (SELECT full_date FROM ${dim_date} WHERE is_month_end)
    ON full_date BETWEEN hire_date AND coalesce(last_day(termination_date), DATE '2025-12-31')
WHERE department || location || job_level IS NOT NULL
