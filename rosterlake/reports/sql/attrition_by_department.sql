-- (20 * n + d) // (2 * d) / 10 is n / d rounded half up to one decimal, in integers.
WITH quarters AS (
    SELECT year, quarter_name, department_name,
        count(*) FILTER (termination_flag = 1) AS terminations,
        count(*) FILTER (voluntary_termination_flag = 1) AS voluntary_terminations,
        count(*) FILTER (headcount_flag = 1) AS heads,
        count(DISTINCT snapshot_date) AS months
    FROM ${dated_snapshot}
    GROUP BY ALL
)
SELECT * EXCLUDE (heads, months),
    (20 * heads + months) // (2 * months) / 10 AS avg_monthly_headcount,
    (2000 * voluntary_terminations * months + heads) // nullif(2 * heads, 0) / 10
        AS quarterly_voluntary_attrition_pct
FROM quarters
