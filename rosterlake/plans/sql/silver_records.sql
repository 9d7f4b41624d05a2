-- Every Silver row, with its values as a list of texts.
SELECT 'hris_employees' AS table_name, employee_id AS record_key,
    [unpack(COLUMNS(*)::VARCHAR)] AS texts
FROM ${silver_employees}
UNION ALL
SELECT 'ats_requisitions', req_id, [unpack(COLUMNS(*)::VARCHAR)] FROM ${silver_requisitions}
UNION ALL
SELECT 'ats_candidates', candidate_id, [unpack(COLUMNS(*)::VARCHAR)] FROM ${silver_candidates}
UNION ALL
SELECT 'survey_engagement', response_id, [unpack(COLUMNS(*)::VARCHAR)] FROM ${silver_survey}
