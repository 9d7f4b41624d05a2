SELECT *, count(*) OVER period AS answers_seen
FROM ${silver_survey}
WINDOW period AS (PARTITION BY employee_id, survey_quarter, category)
QUALIFY response_id = max(response_id) OVER period
