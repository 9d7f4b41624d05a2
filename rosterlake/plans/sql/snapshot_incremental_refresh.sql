WITH versions AS (
    SELECT *, false AS is_new FROM ${fact_employee_snapshot}
    UNION ALL (
        WITH hris_employees AS ${delivered_employees} SELECT *, true FROM ${fact_employee_snapshot}
    )
)
SELECT snapshot_date, department_name,
    count(*) FILTER (headcount_flag = 1 AND NOT is_new) AS headcount_before,
    count(*) FILTER (headcount_flag = 1 AND is_new) AS headcount_after,
    count(*) FILTER (new_hire_flag = 1 AND NOT is_new) AS new_hires_before,
    count(*) FILTER (new_hire_flag = 1 AND is_new) AS new_hires_after,
    count(*) FILTER (termination_flag = 1 AND NOT is_new) AS terminations_before,
    count(*) FILTER (termination_flag = 1 AND is_new) AS terminations_after
FROM versions
GROUP BY ALL
HAVING (headcount_before, new_hires_before, terminations_before)
    <> (headcount_after, new_hires_after, terminations_after)
