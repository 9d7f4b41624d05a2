WITH years AS (
    SELECT year, department_name, sum(voluntary_termination_flag) AS resigned,
        sum(headcount_flag) AS heads, count(DISTINCT snapshot_date) AS months
    FROM ${dated_snapshot}
    GROUP BY ALL
)
SELECT year, department_name, resigned::BIGINT AS voluntary_terminations,
    heads / months AS avg_monthly_headcount,
    resigned * months / nullif(heads, 0) AS voluntary_attrition,
    CASE WHEN heads > 0 THEN (
        SELECT 1 + count(*)::INTEGER FROM years other
        WHERE other.year = own.year AND other.heads > 0
            AND other.resigned * other.months * own.heads > own.resigned * own.months * other.heads
    ) END AS attrition_rank
FROM years own
