WITH landed AS (
    SELECT target_table AS table_name,
        trim(CASE target_table WHEN 'hris_employees' THEN employee_id
            WHEN 'ats_requisitions' THEN req_id WHEN 'ats_candidates' THEN candidate_id
            ELSE response_id END, ' ') AS record_key,
        count(*) AS landed_rows
    FROM ${bronze_ingest}
    GROUP BY ALL
), reloaded AS (
    WITH hris_employees AS ${delivered_employees},
        ats_requisitions AS ${delivered_requisitions},
        ats_candidates AS ${delivered_candidates},
        survey_engagement AS ${delivered_survey}
    SELECT * FROM ${silver_records}
)
SELECT table_name, record_key,
    CASE WHEN stored.texts IS NULL THEN if(reloaded.texts IS NULL, 'reject', 'insert')
        WHEN reloaded.texts IS NULL THEN 'delete'
        WHEN reloaded.texts IS DISTINCT FROM stored.texts THEN 'update'
        ELSE 'unchanged' END AS merge_action,
    landed_rows
FROM landed
LEFT JOIN ${silver_records} stored USING (table_name, record_key)
LEFT JOIN reloaded USING (table_name, record_key)
WHERE record_key <> ''
