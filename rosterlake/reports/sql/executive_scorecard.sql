WITH staff AS (
    SELECT count(*) FILTER (headcount_flag = 1 AND snapshot_date = DATE '2025-12-31')
            AS total_headcount,
        count(*) FILTER (new_hire_flag = 1) AS new_hires,
        count(*) FILTER (termination_flag = 1) AS employee_exits,
        100 * sum(termination_flag) * count(DISTINCT snapshot_date) / nullif(sum(headcount_flag), 0)
            AS overall_attrition_pct,
        100 * sum(voluntary_termination_flag) * count(DISTINCT snapshot_date)
            / nullif(sum(headcount_flag), 0) AS voluntary_attrition_pct
    FROM ${dated_snapshot}
    WHERE quarter_name = '2025-Q4'
), answers AS (
    SELECT * FROM ${scored_answers} WHERE quarter_name = '2025-Q4'
), applications AS (
    SELECT * FROM ${dated_applications} WHERE quarter_name = '2025-Q4'
)
SELECT *,
    (SELECT avg(engagement) FROM answers) AS avg_engagement,
    (SELECT avg(enps_points) FROM answers) AS enps,
    (SELECT avg(time_to_fill_days) FROM applications) AS avg_time_to_fill_days,
    (SELECT avg(100 * hired_flag) FROM applications) AS hiring_conversion_pct,
    (SELECT count(*) FROM ${silver_requisitions} WHERE lower(status) = 'open') AS open_requisitions
FROM staff
