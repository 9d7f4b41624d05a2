WITH records AS (
    SELECT feed_name, received_at, file_name,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        ) AS fields
    FROM extract_lines
    WHERE line_no <> 1 AND NOT regexp_matches(line_text, '[\r\n]')
        AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
), feeds AS (
    SELECT *,
        CASE WHEN feed_name = 'hris_employees' AND len(fields) = 11 THEN fields END AS e,
        CASE WHEN feed_name = 'ats_requisitions' AND len(fields) = 8 THEN fields END AS r,
        CASE WHEN feed_name = 'ats_candidates' AND len(fields) = 9 THEN fields END AS c,
        CASE WHEN feed_name = 'survey_engagement' AND len(fields) = 6 THEN fields END AS s
    FROM records
)
SELECT feed_name AS target_table, coalesce(e[1], s[2]) AS employee_id, e[2] AS hire_date,
    e[3] AS termination_date, e[4] AS termination_reason,
    coalesce(e[5], r[2], c[3], s[3]) AS department, e[6] AS job_title, e[7] AS job_level,
    coalesce(e[8], r[4]) AS location, e[9] AS gender, e[10] AS manager_id,
    e[11] AS employment_status, coalesce(r[1], c[2]) AS req_id, r[3] AS level,
    r[5] AS opened_date, r[6] AS closed_date, r[7] AS hiring_manager_id, r[8] AS status,
    c[1] AS candidate_id, c[4] AS source, c[5] AS applied_date, c[6] AS furthest_stage,
    c[7] AS furthest_stage_date, c[8] AS final_status, c[9] AS rejection_reason,
    s[1] AS response_id, s[4] AS survey_quarter, s[5] AS category, s[6] AS score,
    received_at AS dw_load_date, file_name AS dw_source_file
FROM feeds
WHERE coalesce(e, r, c, s) IS NOT NULL
