SELECT snapshot_date, year, quarter_name, monthname(snapshot_date) AS month_name,
    department_name, location_name, level_name,
    count(*) FILTER (headcount_flag = 1) AS headcount,
    count(*) FILTER (new_hire_flag = 1) AS new_hires,
    count(*) FILTER (termination_flag = 1) AS terminations,
    count(*) FILTER (voluntary_termination_flag = 1) AS voluntary_terminations
FROM ${dated_snapshot}
GROUP BY ALL
