SELECT quarter_name, department_name, count(engagement) AS scored_answers,
    avg(engagement) AS avg_engagement,
    CASE WHEN sum(engagement - 3) < 0 THEN '⚠ At Risk' WHEN count(engagement) > 0 THEN 'Healthy' END
        AS alert_flag
FROM ${scored_answers}
GROUP BY ALL
