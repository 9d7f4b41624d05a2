-- Every row of the star schema but the calendar, with its key and its content as text.
SELECT dimension AS table_name, member_name AS record_key, NULL::DATE AS snapshot_date, '' AS content
FROM ${dimension_members}
UNION ALL
SELECT 'dim_employee', employee_id, NULL, r::VARCHAR FROM ${current_employee_versions} r
UNION ALL
SELECT 'fact_employee_snapshot', employee_id, snapshot_date, r::VARCHAR
FROM ${fact_employee_snapshot} r
UNION ALL
SELECT 'fact_recruitment', candidate_id, NULL, r::VARCHAR FROM ${fact_recruitment} r
UNION ALL
SELECT 'fact_survey', response_id, NULL, r::VARCHAR FROM ${fact_survey} r
