SELECT employee_id, survey_date, count(*) AS answers, avg(engagement) AS engagement_score,
    avg(manager_score) AS manager_effectiveness, avg(enps_points) AS enps
FROM ${scored_answers}
GROUP BY ALL
