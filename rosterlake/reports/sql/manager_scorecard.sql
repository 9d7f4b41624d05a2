WITH answers AS ${scored_answers}, teams AS (
    SELECT manager_id, department AS department_name, avg(engagement) AS team_mean,
        avg(enps_points) AS team_points
    FROM answers
    WHERE employee_id IN (SELECT employee_id FROM ${fact_employee_snapshot})
    GROUP BY 1, 2
), departments AS (
    SELECT department_name, avg(engagement) AS department_mean FROM answers GROUP BY 1
)
SELECT manager_id, department_name, team_size_ever,
    if(team_size_ever < 5, NULL, total_exits) AS total_exits,
    if(team_size_ever < 5, NULL, voluntary_exits) AS voluntary_exits,
    voluntary_exit_rate_pct,
    if(team_size_ever < 5, NULL, team_mean) AS team_engagement,
    if(team_size_ever < 5, NULL, department_mean) AS department_engagement,
    if(team_size_ever < 5, NULL, team_mean - department_mean) AS engagement_gap,
    if(team_size_ever < 5, NULL, team_points) AS team_enps,
    small_team_suppressed_flag
FROM ${attrition_by_manager}
LEFT JOIN teams USING (manager_id, department_name)
LEFT JOIN departments USING (department_name)
