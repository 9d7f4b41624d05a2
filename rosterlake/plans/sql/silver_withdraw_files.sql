WITH marked AS (
    SELECT *, coalesce(starts_with(dw_source_file, 'hris_employees_202506'), false) AS withdrawn
    FROM hris_employees
), stored AS (
    SELECT employee_id, e AS record FROM ${silver_employees} e
), reloaded AS (
    WITH hris_employees AS (SELECT * EXCLUDE (withdrawn) FROM marked WHERE NOT withdrawn)
    SELECT *, e AS record FROM ${silver_employees} e
)
SELECT employee_id,
    CASE WHEN stored.record IS NOT DISTINCT FROM reloaded.record THEN 'unchanged'
        WHEN reloaded.record IS NULL THEN 'removed'
        WHEN stored.record IS NULL THEN 'restored'
        ELSE 'reverted' END AS outcome,
    department, manager_id, termination_date, employment_status
FROM (SELECT DISTINCT trim(employee_id, ' ') AS employee_id FROM marked WHERE withdrawn)
LEFT JOIN stored USING (employee_id)
LEFT JOIN reloaded USING (employee_id)
WHERE employee_id <> ''
