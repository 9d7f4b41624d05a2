WITH newest AS (
    SELECT trim(COLUMNS(* EXCLUDE (dw_load_date, dw_source_file)), ' ') AS '\0'
    FROM survey_engagement r
    WHERE trim(r.response_id, ' ') <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY trim(r.response_id, ' ')
        ORDER BY r.dw_load_date DESC, r.response_id, r.employee_id, r.department, r.survey_quarter,
            r.category, r.score
    )
), numbered AS (
    SELECT *, CASE WHEN score SIMILAR TO '[+-]?\d+' THEN try_cast(score AS INTEGER) END AS points
    FROM newest
)
SELECT response_id, employee_id, nullif(department, '') AS department, survey_quarter, category,
    CASE WHEN category = 'eNPS (0-10)' AND points BETWEEN 0 AND 10 THEN points
        WHEN category <> 'eNPS (0-10)' AND points BETWEEN 1 AND 5 THEN points END AS score
FROM numbered
WHERE employee_id <> ''
