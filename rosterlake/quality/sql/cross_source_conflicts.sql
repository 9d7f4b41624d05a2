WITH e AS ${silver_employees}, r AS ${silver_requisitions}, c AS ${silver_candidates},
    v AS ${assignment_versions}
SELECT 'assignment_differs' AS conflict, 'hris_employees' AS table_name, employee_id AS record_key,
    NULL::VARCHAR AS related_key
FROM e JOIN v USING (employee_id)
WHERE is_current
    AND (e.department IS DISTINCT FROM v.department OR e.manager_id IS DISTINCT FROM v.manager_id)
UNION ALL
SELECT 'no_assignment', 'hris_employees', employee_id, NULL FROM e ANTI JOIN v USING (employee_id)
UNION ALL
SELECT 'answer_outside_employment', 'survey_engagement', response_id, employee_id
FROM ${fact_survey} JOIN e USING (employee_id)
WHERE survey_date < hire_date OR date_trunc('quarter', survey_date) > termination_date
UNION ALL
SELECT 'unknown_requisition', 'ats_candidates', candidate_id, req_id
FROM c ANTI JOIN r USING (req_id)
WHERE req_id IS NOT NULL
UNION ALL
SELECT 'application_outside_opening', 'ats_candidates', candidate_id, req_id
FROM c JOIN r USING (req_id)
WHERE applied_date < opened_date OR applied_date > closed_date
UNION ALL
SELECT 'filled_without_hire', 'ats_requisitions', req_id, NULL
FROM r ANTI JOIN (SELECT req_id FROM c WHERE furthest_stage = 'Hired') USING (req_id)
WHERE regexp_full_match(status, '[Ff][Ii][Ll][Ll][Ee][Dd]')
