SELECT quarter_name, department_name,
    avg(score) FILTER (category = 'Manager Effectiveness') AS manager_effectiveness,
    avg(score) FILTER (category = 'Growth') AS growth,
    avg(score) FILTER (category = 'Recognition') AS recognition,
    avg(score) FILTER (category = 'Workload') AS workload,
    avg(score) FILTER (category = 'Belonging') AS belonging
FROM ${scored_answers}
WHERE score IS NOT NULL
    AND category IN ('Manager Effectiveness', 'Growth', 'Recognition', 'Workload', 'Belonging')
GROUP BY ALL
