WITH staff AS (
    SELECT quarter_name, department_name,
        sum(headcount_flag) / count(DISTINCT snapshot_date) AS avg_monthly_headcount,
        sum(voluntary_termination_flag) * count(DISTINCT snapshot_date)
            / nullif(sum(headcount_flag), 0) AS voluntary_attrition
    FROM ${dated_snapshot}
    WHERE year IN (2024, 2025) AND gender = 'Female' AND location_name = 'Remote'
    GROUP BY 1, 2
), hiring AS (
    SELECT quarter_name, department_name, count(*) AS applicants, sum(hired_flag)::BIGINT AS hires
    FROM ${dated_applications}
    WHERE year IN (2024, 2025) AND source_name = 'Job Board'
    GROUP BY 1, 2
), mood AS (
    SELECT quarter_name, department_name, avg(engagement) AS avg_engagement,
        avg(enps_points) AS enps
    FROM ${scored_answers}
    WHERE year IN (2024, 2025) AND gender = 'Female'
    GROUP BY 1, 2
)
SELECT *
FROM staff
FULL JOIN hiring USING (quarter_name, department_name)
FULL JOIN mood USING (quarter_name, department_name)
