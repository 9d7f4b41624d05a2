WITH newest AS (
    SELECT nullif(trim(COLUMNS(* EXCLUDE (dw_load_date, dw_source_file)), ' '), '') AS '\0'
    FROM hris_employees r
    WHERE trim(r.employee_id, ' ') <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY trim(r.employee_id, ' ')
        ORDER BY r.dw_load_date DESC, r.employee_id, r.hire_date, r.termination_date,
            r.termination_reason, r.department, r.job_title, r.job_level, r.location, r.gender,
            r.manager_id, r.employment_status
    )
), dated AS (
    SELECT *,
        CASE WHEN hire_date SIMILAR TO '\d{4}-\d\d-\d\d' AND hire_date > '0001'
            THEN try_cast(hire_date AS DATE) END AS hired,
        CASE WHEN termination_date SIMILAR TO '\d{4}-\d\d-\d\d' AND termination_date >= hire_date
            THEN try_cast(termination_date AS DATE) END AS terminated
    FROM newest
)
SELECT employee_id, hired AS hire_date, terminated AS termination_date,
    CASE WHEN terminated IS NOT NULL THEN termination_reason END AS termination_reason,
    department, job_title, job_level, location, gender, manager_id,
    if(terminated IS NULL, 'Active', 'Terminated') AS employment_status
FROM dated
WHERE hired IS NOT NULL
