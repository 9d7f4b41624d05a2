WITH lags AS (
    SELECT department_name, avg_engagement AS x, unnest([0, 1, 2]) AS lag_quarters,
        unnest([attrition_pct_same_quarter, attrition_pct_next_quarter,
            attrition_pct_two_quarters_later]) AS pct,
        4 * survey_quarter[:4]::INTEGER + survey_quarter[-1]::INTEGER - 1 AS quarter_no
    FROM ${engagement_vs_attrition}
), points AS (
    SELECT *, CASE WHEN (quarter_no + lag_quarters) // 4 <= 2025 THEN pct END AS y FROM lags
)
SELECT department_name, lag_quarters, count(y) AS pairs,
    CASE WHEN count(DISTINCT y) > 1 AND count(DISTINCT x) FILTER (y IS NOT NULL) > 1
        THEN round(corr(x, y), 6) END AS correlation
FROM points
GROUP BY lag_quarters, ROLLUP (department_name)
