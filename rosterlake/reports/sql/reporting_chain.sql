SELECT employee_id,
    CASE WHEN endless THEN 'cycle' WHEN next_up IS NULL THEN 'complete' ELSE 'broken' END
        AS chain_status,
    if(endless, NULL, reached) AS top_employee_id,
    if(endless, NULL, steps) AS depth,
    next_up IS NOT DISTINCT FROM employee_id AS in_cycle
FROM ${reporting_lines}
QUALIFY steps = max(steps) OVER (PARTITION BY employee_id)
