WITH months AS (
    SELECT department_name, snapshot_date, sum(headcount_flag)::BIGINT AS headcount
    FROM ${fact_employee_snapshot}
    WHERE snapshot_date <= DATE '2025-12-31'
    GROUP BY ALL
), periods AS (
    SELECT 'month' AS grain, date_trunc('month', snapshot_date)::DATE AS period_start,
        snapshot_date AS period_end, department_name, headcount
    FROM months
    UNION ALL
    SELECT 'quarter', date_trunc('quarter', snapshot_date)::DATE,
        last_day(date_trunc('quarter', snapshot_date) + INTERVAL 2 MONTH), department_name,
        arg_max(headcount, snapshot_date)
    FROM months
    GROUP BY ALL
)
SELECT now.* EXCLUDE (period_start), before.headcount AS previous_headcount,
    100 * (now.headcount - before.headcount) / nullif(before.headcount, 0) AS growth_pct
FROM periods now
LEFT JOIN periods before ON before.grain = now.grain
    AND before.department_name = now.department_name AND before.period_end = now.period_start - 1
