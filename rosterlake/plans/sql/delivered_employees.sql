-- The raw employee rows once the delivery has landed.
SELECT * FROM hris_employees
UNION ALL
SELECT employee_id, hire_date, termination_date, termination_reason, department, job_title,
    job_level, location, gender, manager_id, employment_status, dw_load_date, dw_source_file
FROM ${bronze_ingest}
WHERE target_table = 'hris_employees'
