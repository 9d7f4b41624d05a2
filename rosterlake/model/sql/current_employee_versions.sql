-- The employee dimension, without its surrogate key.
SELECT employee_id, gender, hire_date, termination_date, termination_reason, employment_status,
    job_title, manager_id, hire_date AS effective_from, NULL::DATE AS effective_to,
    true AS is_current
FROM ${silver_employees}
