WITH series AS (
    SELECT *, engagement_2q_ago AS x, voluntary_attrition AS y, avg_monthly_headcount AS w
    FROM ${leading_indicator_series}
    WHERE engagement_2q_ago IS NOT NULL
), line AS (
    SELECT CASE WHEN count(DISTINCT x) > 1 THEN
            (sum(w) * sum(w * x * y) - sum(w * x) * sum(w * y))
            / (sum(w) * sum(w * x * x) - sum(w * x) * sum(w * x)) END AS slope,
        (sum(w * y) - slope * sum(w * x)) / sum(w) AS intercept
    FROM series
    WHERE y IS NOT NULL
), fitted AS (
    SELECT *, (SELECT slope FROM line) AS slope, (SELECT intercept FROM line) AS intercept
    FROM series
)
SELECT quarter_name, department_name, engagement_2q_ago, voluntary_attrition,
    if(intercept + slope * x < 0, 0, intercept + slope * x) AS predicted_attrition,
    slope, intercept, y IS NULL AS is_forecast
FROM fitted
