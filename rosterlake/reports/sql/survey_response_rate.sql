WITH answered AS (
    SELECT quarter_name, department_name, count(DISTINCT employee_id) AS respondents
    FROM ${scored_answers}
    GROUP BY ALL
), employed AS (
    SELECT quarter_name, department_name,
        sum(headcount_flag) / count(DISTINCT snapshot_date) AS avg_monthly_headcount
    FROM ${dated_snapshot}
    GROUP BY ALL
)
SELECT *, respondents / nullif(avg_monthly_headcount, 0) AS response_rate
FROM answered
FULL JOIN employed USING (quarter_name, department_name)
