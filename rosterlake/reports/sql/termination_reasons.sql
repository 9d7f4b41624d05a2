WITH exits AS (
    SELECT department_name, coalesce(termination_reason, '') AS termination_reason
    FROM ${dated_snapshot}
    WHERE termination_flag = 1
)
SELECT *, starts_with(termination_reason, 'Voluntary') AS is_voluntary, count(*) AS exits,
    count(*) / sum(count(*)) OVER (PARTITION BY department_name) AS department_share
FROM exits
GROUP BY 1, 2
