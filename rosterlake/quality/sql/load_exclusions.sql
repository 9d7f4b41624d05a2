WITH e AS ${silver_employees}, cleaned (table_name, record_key, problem) AS (
    SELECT 'hris_employees', employee_id,
        CASE WHEN department || location || job_level IS NULL THEN 'missing_label'
            WHEN employee_id NOT IN (SELECT employee_id FROM ${fact_employee_snapshot})
                THEN 'outside_calendar' END
    FROM e
    UNION ALL
    SELECT 'ats_requisitions', req_id, NULL FROM ${silver_requisitions}
    UNION ALL
    SELECT 'ats_candidates', candidate_id,
        CASE WHEN department || source IS NULL THEN 'missing_label'
            WHEN candidate_id NOT IN (SELECT candidate_id FROM ${fact_recruitment})
                THEN 'outside_calendar' END
    FROM ${silver_candidates}
    UNION ALL
    SELECT 'survey_engagement', response_id,
        CASE WHEN employee_id NOT IN (SELECT employee_id FROM e) THEN 'unknown_employee'
            WHEN department || category IS NULL THEN 'missing_label'
            WHEN response_id NOT IN (SELECT response_id FROM ${fact_survey})
                THEN 'outside_calendar' END
    FROM ${silver_survey}
)
SELECT table_name, record_key, dw_load_date,
    CASE WHEN record_key IS NULL THEN 'no_key' WHEN place > 1 THEN 'superseded'
        WHEN cleaned.record_key IS NULL THEN 'missing_required' ELSE problem END AS reason
FROM ${raw_records}
LEFT JOIN cleaned USING (table_name, record_key)
WHERE reason IS NOT NULL
