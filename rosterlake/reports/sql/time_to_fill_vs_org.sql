WITH fills AS (
    SELECT department_name, time_to_fill_days AS days FROM ${fact_recruitment} WHERE days >= 0
)
SELECT department_name, count(*) AS filled_positions, avg(days) AS avg_time_to_fill_days,
    (SELECT avg(days) FROM fills) AS org_avg_days,
    avg(days) - (SELECT avg(days) FROM fills) AS difference_days
FROM fills
GROUP BY department_name
