WITH quarters AS (
    SELECT quarter_name, department_name,
        sum(headcount_flag) / count(DISTINCT snapshot_date) AS avg_monthly_headcount,
        sum(termination_flag)::BIGINT AS terminations,
        sum(voluntary_termination_flag)::BIGINT AS voluntary_terminations,
        count(*) FILTER (termination_flag > voluntary_termination_flag) AS involuntary_terminations,
        nullif(sum(headcount_flag), 0) AS heads,
        count(DISTINCT snapshot_date) AS months
    FROM ${dated_snapshot}
    GROUP BY quarter_name, ROLLUP (department_name)
)
SELECT * EXCLUDE (heads, months),
    100 * terminations * months / heads AS overall_attrition_pct,
    100 * voluntary_terminations * months / heads AS voluntary_attrition_pct,
    100 * involuntary_terminations * months / heads AS involuntary_attrition_pct
FROM quarters
