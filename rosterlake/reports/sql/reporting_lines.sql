-- Every employee with each person on their reporting line, themself first, until one repeats.
WITH RECURSIVE staff AS ${silver_employees}, walk AS (
    SELECT employee_id, employee_id AS reached, manager_id AS next_up, 0 AS steps,
        [employee_id] AS visited
    FROM staff
    UNION ALL
    SELECT walk.employee_id, boss.employee_id, boss.manager_id, steps + 1,
        list_append(visited, boss.employee_id)
    FROM walk
    JOIN staff boss ON boss.employee_id = next_up
    WHERE NOT list_contains(visited, next_up)
)
SELECT * EXCLUDE (visited),
    bool_or(coalesce(list_contains(visited, next_up), false)) OVER (PARTITION BY employee_id)
        AS endless
FROM walk
