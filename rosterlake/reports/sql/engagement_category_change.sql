WITH means AS (
    SELECT quarter_name, department_name, category, avg(score) AS avg_score, quarter_no
    FROM ${scored_answers}
    WHERE engagement IS NOT NULL
    GROUP BY ALL
)
SELECT now.* EXCLUDE (quarter_no), before.avg_score AS prior_avg_score,
    now.avg_score - before.avg_score AS score_change
FROM means now
LEFT JOIN means before ON before.department_name = now.department_name
    AND before.category = now.category AND before.quarter_no = now.quarter_no - 1
