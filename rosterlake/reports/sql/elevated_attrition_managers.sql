WITH teams AS (
    SELECT *, sum(voluntary_exits) OVER department AS lost,
        sum(team_size_ever) OVER department AS staff
    FROM ${attrition_by_manager}
    WINDOW department AS (PARTITION BY department_name)
)
SELECT department_name, manager_id, team_size_ever, voluntary_exits,
    team_size_ever * lost / staff AS expected_exits,
    (voluntary_exits * staff - team_size_ever * lost) / staff AS excess_exits,
    row_number() OVER (
        PARTITION BY department_name
        ORDER BY voluntary_exits * staff - team_size_ever * lost DESC, manager_id
    )::INTEGER AS manager_rank
FROM teams
WHERE team_size_ever >= 5 AND voluntary_exits * staff > team_size_ever * lost
QUALIFY manager_rank <= 10
