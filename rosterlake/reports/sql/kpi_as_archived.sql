-- Each quarter's archive becomes a set of employees of its own, by putting the date before the id.
WITH closes AS (
    SELECT max(full_date) AS quarter_end FROM ${dim_date} WHERE year <= 2025 GROUP BY quarter_name
), archives AS (
    SELECT r.* REPLACE (quarter_end || trim(employee_id, ' ') AS employee_id)
    FROM hris_employees r
    JOIN closes ON dw_load_date::DATE <= quarter_end + 1
    WHERE trim(r.employee_id, ' ') <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY quarter_end, trim(r.employee_id, ' ')
        ORDER BY dw_load_date DESC, r.employee_id, hire_date, termination_date, termination_reason,
            department, job_title, job_level, location, gender, manager_id, employment_status
    )
), both_versions AS (
    SELECT *, true AS reported
    FROM (WITH hris_employees AS (FROM archives) FROM ${fact_employee_snapshot})
    WHERE date_trunc('quarter', snapshot_date) = date_trunc('quarter', employee_id[:10]::DATE)
    UNION ALL
    SELECT *, false FROM ${fact_employee_snapshot}
)
SELECT quarter_end, department_name,
    count(*) FILTER (reported AND headcount_flag = 1 AND snapshot_date = quarter_end)
        AS reported_headcount,
    count(*) FILTER (NOT reported AND headcount_flag = 1 AND snapshot_date = quarter_end)
        AS final_headcount,
    count(*) FILTER (reported AND termination_flag = 1) AS reported_terminations,
    count(*) FILTER (NOT reported AND termination_flag = 1) AS final_terminations
FROM both_versions
JOIN closes ON date_trunc('quarter', quarter_end) = date_trunc('quarter', snapshot_date)
GROUP BY ALL
