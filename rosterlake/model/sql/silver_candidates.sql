WITH newest AS (
    SELECT nullif(trim(COLUMNS(* EXCLUDE (dw_load_date, dw_source_file)), ' '), '') AS '\0'
    FROM ats_candidates r
    WHERE trim(r.candidate_id, ' ') <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY trim(r.candidate_id, ' ')
        ORDER BY r.dw_load_date DESC, r.candidate_id, r.req_id, r.department, r.source,
            r.applied_date, r.furthest_stage, r.furthest_stage_date, r.final_status,
            r.rejection_reason
    )
), dated AS (
    SELECT *,
        CASE WHEN applied_date SIMILAR TO '\d{4}-\d\d-\d\d' AND applied_date > '0001'
            THEN try_cast(applied_date AS DATE) END AS applied,
        CASE WHEN furthest_stage_date SIMILAR TO '\d{4}-\d\d-\d\d' AND furthest_stage_date > '0001'
            THEN try_cast(furthest_stage_date AS DATE) END AS reached
    FROM newest
)
SELECT candidate_id, req_id, department, source, applied AS applied_date,
    if(furthest_stage IN ('Applied', 'Phone Screen', 'Onsite', 'Offer', 'Hired'),
        furthest_stage, 'Unknown') AS furthest_stage,
    reached AS furthest_stage_date,
    if(final_status IN ('Hired', 'Rejected', 'In Process'), final_status, 'Unknown')
        AS final_status,
    rejection_reason
FROM dated
WHERE applied IS NOT NULL
