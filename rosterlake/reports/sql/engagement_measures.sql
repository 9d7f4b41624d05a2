WITH sliced AS (
    SELECT *, unnest(['all', 'department', 'gender', 'employment_status']) AS slice_name,
        unnest(['all', department_name, coalesce(gender, ''), employment_status]) AS slice_value
    FROM ${scored_answers}
)
SELECT quarter_name, slice_name, slice_value, count(DISTINCT employee_id) AS respondents,
    avg(engagement) AS avg_engagement, avg(manager_score) AS manager_effectiveness,
    avg(enps_points) AS enps
FROM sliced
GROUP BY ALL
