WITH e AS ${silver_employees}, c AS ${silver_candidates},
found (rule_name, table_name, record_key) AS (
    SELECT 'future_hire_date', 'hris_employees', employee_id FROM e WHERE year(hire_date) > 2025
    UNION ALL
    SELECT 'missing_manager', 'hris_employees', employee_id FROM e WHERE manager_id IS NULL
    UNION ALL
    SELECT 'missing_department', 'hris_employees', employee_id FROM e WHERE department IS NULL
    UNION ALL
    SELECT 'missing_department', 'ats_requisitions', req_id FROM ${silver_requisitions}
    WHERE department IS NULL
    UNION ALL
    SELECT 'missing_department', 'ats_candidates', candidate_id FROM c WHERE department IS NULL
    UNION ALL
    SELECT 'missing_department', 'survey_engagement', response_id FROM ${silver_survey}
    WHERE department IS NULL
    UNION ALL
    SELECT 'hire_without_source', 'ats_candidates', candidate_id FROM c
    WHERE furthest_stage = 'Hired' AND source IS NULL
    UNION ALL
    SELECT 'missing_req_id', 'ats_candidates', candidate_id FROM c WHERE req_id IS NULL
)
SELECT *, if(rule_name = 'missing_manager', 'WARN', 'FAIL') AS severity
FROM found
