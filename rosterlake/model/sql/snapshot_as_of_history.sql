SELECT s.employee_id, snapshot_date,
    if(v.employee_id IS NULL, e.department, v.department) AS department_name,
    if(v.employee_id IS NULL, e.manager_id, v.manager_id) AS manager_id,
    v.employee_id IS NOT NULL AS from_history,
    headcount_flag, new_hire_flag, termination_flag, voluntary_termination_flag
FROM ${fact_employee_snapshot} s
JOIN ${silver_employees} e ON e.employee_id = s.employee_id
LEFT JOIN ${assignment_versions} v ON v.employee_id = s.employee_id
    AND snapshot_date >= effective_from AND snapshot_date < coalesce(effective_to, DATE 'infinity')
