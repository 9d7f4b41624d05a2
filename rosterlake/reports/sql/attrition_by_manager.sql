WITH teams AS (
    SELECT manager_id, department AS department_name, count(*) AS team_size_ever,
        count(termination_date) AS total_exits,
        count(*) FILTER (starts_with(termination_reason, 'Voluntary')) AS voluntary_exits
    FROM ${silver_employees}
    WHERE manager_id IS NOT NULL
        AND employee_id IN (SELECT employee_id FROM ${fact_employee_snapshot})
    GROUP BY ALL
)
SELECT *,
    if(team_size_ever < 5, NULL,
        (2000 * voluntary_exits + team_size_ever) // (2 * team_size_ever) / 10)
        AS voluntary_exit_rate_pct,
    (team_size_ever < 5)::INTEGER AS small_team_suppressed_flag
FROM teams
