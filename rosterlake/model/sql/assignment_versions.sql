-- The history of departments and managers, without its surrogate key.
WITH newest AS (
    SELECT nullif(trim(COLUMNS(* EXCLUDE (dw_load_date, dw_source_file)), ' '), '') AS '\0'
    FROM hris_assignments r
    QUALIFY 1 = row_number() OVER (
        PARTITION BY trim(r.employee_id, ' '), trim(r.effective_date, ' ')
        ORDER BY r.dw_load_date DESC, r.employee_id, r.effective_date, r.department, r.manager_id
    )
), dated AS (
    SELECT employee_id, department, manager_id,
        CASE WHEN effective_date SIMILAR TO '\d{4}-\d\d-\d\d' AND effective_date > '0001'
            THEN try_cast(effective_date AS DATE) END AS effective_from
    FROM newest
), changes AS (
    SELECT *
    FROM dated
    WHERE employee_id IS NOT NULL AND effective_from IS NOT NULL
    WINDOW timeline AS (PARTITION BY employee_id ORDER BY effective_from)
    QUALIFY row_number() OVER timeline = 1
        OR department IS DISTINCT FROM lag(department) OVER timeline
        OR manager_id IS DISTINCT FROM lag(manager_id) OVER timeline
)
SELECT *, lead(effective_from) OVER timeline AS effective_to,
    lead(effective_from) OVER timeline IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY employee_id ORDER BY effective_from)
