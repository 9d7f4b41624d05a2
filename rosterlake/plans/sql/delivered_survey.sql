-- The raw survey rows once the delivery has landed.
SELECT * FROM survey_engagement
UNION ALL
SELECT response_id, employee_id, department, survey_quarter, category, score, dw_load_date,
    dw_source_file
FROM ${bronze_ingest}
WHERE target_table = 'survey_engagement'
