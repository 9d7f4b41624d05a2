WITH teams AS (
    SELECT manager_id, quarter_name, count(DISTINCT employee_id) AS team_size,
        sum(voluntary_termination_flag)::BIGINT AS resigned,
        sum(headcount_flag) AS heads, count(DISTINCT snapshot_date) AS months
    FROM ${dated_snapshot}
    WHERE manager_id IS NOT NULL
    GROUP BY ALL
), mood AS (
    SELECT manager_id, quarter_name, avg(engagement) AS overall, avg(manager_score) AS of_manager
    FROM ${scored_answers}
    GROUP BY ALL
)
SELECT manager_id, quarter_name, team_size,
    if(team_size < 5, NULL, resigned) AS voluntary_terminations,
    if(team_size < 5, NULL, resigned * months / nullif(heads, 0)) AS voluntary_attrition,
    if(team_size < 5, NULL, overall) AS avg_engagement,
    if(team_size < 5, NULL, of_manager) AS manager_effectiveness,
    (team_size < 5)::INTEGER AS small_team_suppressed_flag
FROM teams
LEFT JOIN mood USING (manager_id, quarter_name)
