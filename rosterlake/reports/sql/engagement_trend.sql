WITH groups AS (
    SELECT survey_quarter, department_name, category, count(score) AS responses,
        sum(score) AS total, sum(enps_points) AS net
    FROM ${scored_answers}
    GROUP BY ALL
    HAVING responses > 0
)
SELECT * EXCLUDE (total, net),
    (200 * total + responses) // (2 * responses) / 100 AS avg_score,
    sign(net) * ((20 * abs(net) + responses) // (2 * responses)) / 10 AS enps
FROM groups
