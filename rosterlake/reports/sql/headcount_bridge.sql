WITH months AS (
    SELECT *, coalesce(department_name, '') AS department FROM ${snapshot_as_of_history}
), moves AS (
    SELECT now.snapshot_date, before.department AS origin, now.department AS destination
    FROM months now
    JOIN months before ON before.employee_id = now.employee_id
        AND last_day(before.snapshot_date + 1) = now.snapshot_date
    WHERE before.department <> now.department
), entries AS (
    SELECT snapshot_date, department, new_hire_flag AS hired, termination_flag AS exited,
        headcount_flag AS stays
    FROM months
    UNION ALL BY NAME
    SELECT last_day(snapshot_date + 1) AS snapshot_date, department, 1 AS carried
    FROM months
    WHERE headcount_flag = 1
    UNION ALL BY NAME
    SELECT snapshot_date, department, 1 AS carried
    FROM months
    WHERE snapshot_date = DATE '2022-01-31' AND new_hire_flag = 0
    UNION ALL BY NAME
    SELECT snapshot_date, destination AS department, 1 AS came FROM moves
    UNION ALL BY NAME
    SELECT snapshot_date, origin AS department, 1 AS went FROM moves
)
SELECT snapshot_date, department AS department_name, count(carried) AS opening_headcount,
    count(*) FILTER (hired = 1) AS new_hires, count(came) AS transfers_in,
    count(went) AS transfers_out, count(*) FILTER (exited = 1) AS terminations,
    count(*) FILTER (stays = 1) AS closing_headcount
FROM entries
WHERE snapshot_date <= DATE '2025-12-31'
GROUP BY ALL
