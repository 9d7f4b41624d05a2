WITH employees AS (
    SELECT *, try_cast(regexp_extract(
        trim(COLUMNS('^(hire|termination)_date'), ' '), '^\d{4}-\d\d-\d\d$'
    ) AS DATE) AS '\1_day'
    FROM hris_employees
), requisitions AS (
    SELECT *, try_cast(regexp_extract(
        trim(COLUMNS('^(opened|closed)_date'), ' '), '^\d{4}-\d\d-\d\d$'
    ) AS DATE) AS '\1_day'
    FROM ats_requisitions
), answers AS (
    SELECT *, trim(category, ' ') AS question,
        try_cast(regexp_extract(trim(score, ' '), '^[+-]?\d+$') AS DOUBLE) AS points
    FROM survey_engagement
), verdicts (check_id, file, broken) AS (
    SELECT 7, dw_source_file, NOT EXISTS (
        SELECT 1 FROM employees e
        WHERE trim(e.employee_id, ' ') = nullif(trim(answers.employee_id, ' '), '')
    )
    FROM answers
    UNION ALL
    SELECT 8, dw_source_file, termination_day < hire_day AND year(termination_day) > 0
    FROM employees
    UNION ALL
    SELECT 9, dw_source_file, trim(employment_status, ' ')
        IS DISTINCT FROM if(year(termination_day) > 0, 'Terminated', 'Active')
    FROM employees
    UNION ALL
    SELECT 10, dw_source_file, if(question = 'eNPS (0-10)', points NOT BETWEEN 0 AND 10,
        question <> '' AND points NOT BETWEEN 1 AND 5)
    FROM answers
    UNION ALL
    SELECT 11, dw_source_file, closed_day < opened_day AND year(closed_day) > 0 FROM requisitions
)
SELECT check_id, coalesce(file, '') AS source_file, count(*) FILTER (broken) AS violations,
    count(*) AS file_rows
FROM verdicts
GROUP BY ALL
HAVING violations > 0
