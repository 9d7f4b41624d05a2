WITH surveys AS (
    SELECT survey_quarter, department_name, quarter_no,
        (200 * sum(engagement) + count(engagement)) // (2 * count(engagement)) / 100
            AS avg_engagement,
        (200 * sum(manager_score) + count(manager_score)) // nullif(2 * count(manager_score), 0)
            / 100 AS avg_manager_effectiveness
    FROM ${scored_answers}
    WHERE engagement IS NOT NULL
    GROUP BY ALL
), lags AS (
    SELECT s.*, a.year * 4 + a.quarter_name[-1]::INTEGER - 1 - s.quarter_no AS later,
        voluntary_terminations AS exits, quarterly_voluntary_attrition_pct AS pct
    FROM surveys s
    LEFT JOIN ${attrition_by_department} a USING (department_name)
)
SELECT survey_quarter, department_name, avg_engagement, avg_manager_effectiveness,
    any_value(exits) FILTER (later = 0) AS attrition_same_quarter,
    any_value(exits) FILTER (later = 1) AS attrition_next_quarter,
    any_value(exits) FILTER (later = 2) AS attrition_two_quarters_later,
    any_value(pct) FILTER (later = 0) AS attrition_pct_same_quarter,
    any_value(pct) FILTER (later = 1) AS attrition_pct_next_quarter,
    any_value(pct) FILTER (later = 2) AS attrition_pct_two_quarters_later
FROM lags
GROUP BY ALL
