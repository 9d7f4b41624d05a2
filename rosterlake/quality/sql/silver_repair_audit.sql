WITH headers (table_name, names) AS (
    VALUES
        ('hris_employees', ['employee_id', 'hire_date', 'termination_date', 'termination_reason',
            'department', 'job_title', 'job_level', 'location', 'gender', 'manager_id',
            'employment_status']),
        ('ats_requisitions', ['req_id', 'department', 'level', 'location', 'opened_date',
            'closed_date', 'hiring_manager_id', 'status']),
        ('ats_candidates', ['candidate_id', 'req_id', 'department', 'source', 'applied_date',
            'furthest_stage', 'furthest_stage_date', 'final_status', 'rejection_reason']),
        ('survey_engagement', ['response_id', 'employee_id', 'department', 'survey_quarter',
            'category', 'score'])
), cells AS (
    SELECT table_name, generate_subscripts(raw.texts, 1) AS place, unnest(raw.texts) AS was,
        unnest(cleaned.texts) AS became, true AS present
    FROM ${raw_records} raw
    JOIN ${silver_records} cleaned USING (table_name, record_key)
    WHERE raw.place = 1
)
SELECT table_name, column_name,
    count(*) FILTER (present AND became IS NOT DISTINCT FROM was) AS unchanged,
    count(*) FILTER (became IS NULL AND was IS NOT NULL) AS nulled,
    count(*) FILTER (became <> was AND became = trim(was, ' ')) AS trimmed,
    count(present) - unchanged - nulled - trimmed AS replaced
FROM (
    SELECT table_name, generate_subscripts(names, 1) AS place, unnest(names) AS column_name
    FROM headers
)
LEFT JOIN cells USING (table_name, place)
GROUP BY table_name, column_name
