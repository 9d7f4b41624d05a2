WITH newest AS (
    SELECT nullif(trim(COLUMNS(* EXCLUDE (dw_load_date, dw_source_file)), ' '), '') AS '\0'
    FROM ats_requisitions r
    WHERE trim(r.req_id, ' ') <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY trim(r.req_id, ' ')
        ORDER BY r.dw_load_date DESC, r.req_id, r.department, r.level, r.location, r.opened_date,
            r.closed_date, r.hiring_manager_id, r.status
    )
), dated AS (
    SELECT *,
        CASE WHEN opened_date SIMILAR TO '\d{4}-\d\d-\d\d' AND opened_date > '0001'
            THEN try_cast(opened_date AS DATE) END AS opened,
        CASE WHEN closed_date SIMILAR TO '\d{4}-\d\d-\d\d' AND closed_date >= opened_date
            THEN try_cast(closed_date AS DATE) END AS closed
    FROM newest
)
SELECT req_id, department, level, location, opened AS opened_date, closed AS closed_date,
    hiring_manager_id,
    if(status SIMILAR TO '(?i)open|filled', status, 'Unknown') AS status
FROM dated
WHERE opened IS NOT NULL
