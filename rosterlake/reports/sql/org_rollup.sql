WITH scores AS (
    SELECT employee_id, sum(engagement) AS total, count(engagement) AS answers
    FROM ${scored_answers}
    GROUP BY ALL
)
SELECT reached AS leader_id, count(*) FILTER (steps = 1) AS direct_reports, count(*) AS org_size,
    max(steps) AS levels_below,
    count(*) FILTER (year(hire_date) <= 2025 AND coalesce(year(termination_date) > 2025, true))
        AS active_headcount,
    if(org_size < 5, NULL, count(*) FILTER (starts_with(termination_reason, 'Voluntary')))
        AS voluntary_exits,
    if(org_size < 5, NULL, sum(total) / sum(answers)) AS avg_engagement,
    (org_size < 5)::INTEGER AS small_team_suppressed_flag
FROM ${reporting_lines}
JOIN ${silver_employees} USING (employee_id)
LEFT JOIN scores USING (employee_id)
WHERE steps > 0 AND NOT endless
GROUP BY reached
