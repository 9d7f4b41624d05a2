-- Checks 12 to 15, without their descriptions.
WITH e AS ${silver_employees}, months AS ${fact_employee_snapshot},
counts (check_id, wanted, found) AS (
    SELECT 12, (SELECT count(termination_date) FROM e), sum(termination_flag) FROM months
    UNION ALL
    SELECT 13, (SELECT count(*) FROM e), sum(new_hire_flag) FROM months
    UNION ALL
    SELECT 14,
        (SELECT count(*) FROM e
         WHERE year(hire_date) <= 2025 AND coalesce(year(termination_date) > 2025, true)),
        sum(headcount_flag) FILTER (snapshot_date = DATE '2025-12-31')
    FROM months
    UNION ALL
    SELECT 15, (SELECT count(*) FILTER (furthest_stage = 'Hired') FROM ${silver_candidates}),
        sum(hired_flag)
    FROM ${fact_recruitment}
)
SELECT check_id, 'KPIReconciliation' AS check_group, if(found = wanted, 'PASS', 'FAIL') AS status,
    wanted::VARCHAR AS expected, found::VARCHAR AS actual
FROM counts
