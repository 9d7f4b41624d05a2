WITH hired AS (
    SELECT quarter_name, department_name, furthest_stage_date - c.applied_date AS days
    FROM ${dated_applications}
    JOIN ${silver_candidates} c USING (candidate_id)
    WHERE hired_flag = 1
)
SELECT quarter_name, department_name, count(*) AS hires,
    count(*) FILTER (days >= 0) AS timed_hires,
    avg(days) FILTER (days >= 0) AS avg_time_to_hire_days
FROM hired
GROUP BY ALL
