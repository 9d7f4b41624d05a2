WITH groups AS (
    SELECT snapshot_date, department_name, count(*) AS headcount,
        list_sort(list(tenure_days)) AS days
    FROM ${fact_employee_snapshot}
    WHERE headcount_flag = 1
    GROUP BY snapshot_date, ROLLUP (department_name)
)
SELECT * EXCLUDE (days),
    days[(25 * headcount + 99) // 100] AS p25_days,
    days[(50 * headcount + 99) // 100] AS p50_days,
    days[(75 * headcount + 99) // 100] AS p75_days,
    days[(90 * headcount + 99) // 100] AS p90_days
FROM groups
