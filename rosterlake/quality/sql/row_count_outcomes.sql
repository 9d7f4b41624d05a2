-- Checks 1 to 4, without their descriptions.
WITH counts (check_id, wanted, found) AS (
    SELECT 1, (SELECT count(*) FROM hris_employees), count(*) FROM ${silver_employees}
    UNION ALL
    SELECT 2, (SELECT count(*) FROM ${silver_employees}), count(*) FROM ${current_employee_versions}
    UNION ALL
    SELECT 3, (SELECT count(*) FROM ats_candidates), count(*) FROM ${fact_recruitment}
    UNION ALL
    SELECT 4, (SELECT count(*) FROM survey_engagement), count(*) FROM ${fact_survey}
)
SELECT check_id, 'RowCounts' AS check_group,
    if(found = wanted, 'PASS', if(check_id <> 2 AND 50 * found >= 49 * wanted, 'WARN', 'FAIL'))
        AS status,
    wanted::VARCHAR AS expected, found::VARCHAR AS actual
FROM counts
