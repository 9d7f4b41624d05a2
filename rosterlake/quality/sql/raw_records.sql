-- Every raw row, with its source values as a list and its rank among the rows of its key.
WITH records (table_name, dw_load_date, cells) AS (
    SELECT 'hris_employees', dw_load_date, [unpack(COLUMNS(*)::VARCHAR)] FROM hris_employees
    UNION ALL
    SELECT 'ats_requisitions', dw_load_date, [unpack(COLUMNS(*)::VARCHAR)] FROM ats_requisitions
    UNION ALL
    SELECT 'ats_candidates', dw_load_date, [unpack(COLUMNS(*)::VARCHAR)] FROM ats_candidates
    UNION ALL
    SELECT 'survey_engagement', dw_load_date, [unpack(COLUMNS(*)::VARCHAR)] FROM survey_engagement
)
SELECT table_name, dw_load_date, cells[:-3] AS texts, nullif(trim(cells[1], ' '), '') AS record_key,
    row_number() OVER (PARTITION BY table_name, record_key ORDER BY dw_load_date DESC, texts)
        AS place
FROM records
