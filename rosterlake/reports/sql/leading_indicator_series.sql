WITH earlier AS (
    SELECT department_name, quarter_no + 2 AS quarter_no, avg(engagement) AS engagement_2q_ago
    FROM ${scored_answers}
    WHERE engagement IS NOT NULL AND survey_date <= DATE '2026-06-30'
    GROUP BY ALL
)
SELECT quarter_no // 4 || '-Q' || quarter_no % 4 + 1 AS quarter_name, department_name,
    average AS avg_monthly_headcount, rate AS voluntary_attrition, engagement_2q_ago
FROM ${department_quarters}
FULL JOIN earlier USING (department_name, quarter_no)
