SELECT 'dim_date' AS table_name, count(*) AS rows_loaded, 0::BIGINT AS rows_excluded
FROM ${dim_date}
UNION ALL
SELECT dimension, count(member_name), 0
FROM unnest(['dim_department', 'dim_location', 'dim_job_level', 'dim_recruitment_source'])
    names (dimension)
LEFT JOIN ${dimension_members} USING (dimension)
GROUP BY dimension
UNION ALL
SELECT 'dim_employee', count(*), 0 FROM ${current_employee_versions}
UNION ALL
SELECT 'fact_employee_snapshot', count(*),
    (SELECT count(*) FROM ${silver_employees}) - count(DISTINCT employee_id)
FROM ${fact_employee_snapshot}
UNION ALL
SELECT 'fact_recruitment', count(*), (SELECT count(*) FROM ${silver_candidates}) - count(*)
FROM ${fact_recruitment}
UNION ALL
SELECT 'fact_survey', count(*), (SELECT count(*) FROM ${silver_survey}) - count(*)
FROM ${fact_survey}
