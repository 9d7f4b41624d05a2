WITH e AS ${silver_employees}, counts (table_name, violations) AS (
    SELECT 'hris_employees', [
        count(*) FILTER (greatest(length(employee_id), length(manager_id)) > 20
            OR length(gender) > 30 OR length(job_level) > 50 OR length(job_title) > 150
            OR greatest(length(termination_reason), length(department), length(location)) > 100),
        count(*) - count(employee_id || hire_date || employment_status),
        count(*) - count(DISTINCT employee_id),
        0
    ]
    FROM e
    UNION ALL
    SELECT 'ats_requisitions', [
        count(*) FILTER (greatest(length(req_id), length(hiring_manager_id)) > 20
            OR length(level) > 50 OR greatest(length(department), length(location)) > 100),
        count(*) - count(req_id || opened_date || status),
        count(*) - count(DISTINCT req_id),
        0
    ]
    FROM ${silver_requisitions}
    UNION ALL
    SELECT 'ats_candidates', [
        count(*) FILTER (greatest(length(candidate_id), length(req_id)) > 20 OR length(source) > 50
            OR greatest(length(department), length(rejection_reason)) > 100),
        count(*) - count(candidate_id || applied_date || furthest_stage || final_status),
        count(*) - count(DISTINCT candidate_id),
        count(department || source) FILTER (year(applied_date) NOT BETWEEN 2022 AND 2026)
    ]
    FROM ${silver_candidates}
    UNION ALL
    SELECT 'survey_engagement', [
        count(*) FILTER (greatest(length(response_id), length(employee_id)) > 20
            OR length(survey_quarter) > 10 OR length(category) > 50 OR length(department) > 100),
        count(*) - count(response_id || employee_id || survey_quarter || category),
        count(*) - count(DISTINCT response_id),
        count(department) FILTER (employee_id IN (SELECT employee_id FROM e)
            AND NOT (survey_quarter GLOB '202[2-6]*' AND survey_quarter GLOB '*[1-4]'))
    ]
    FROM ${silver_survey}
)
SELECT table_name,
    unnest(['too_long', 'null_required', 'repeated_key', 'date_not_in_calendar']) AS rule_name,
    unnest(violations) AS violations,
    (SELECT max(list_max(violations)) = 0 FROM counts) AS publishable
FROM counts
