WITH arrivals AS (
    SELECT dw_load_date::DATE AS load_day,
        coalesce(trim(response_id, ' ') <> '' AND trim(employee_id, ' ') <> '', false) AS has_ids,
        try_cast(regexp_extract(trim(score, ' '), '^[+-]?\d+$') AS DOUBLE) AS points,
        coalesce(if(trim(category, ' ') = 'eNPS (0-10)', points BETWEEN 0 AND 10,
            category IS NOT NULL AND points BETWEEN 1 AND 5), false) AS has_score
    FROM survey_engagement
)
SELECT load_day, count(*) AS rows_received, count(*) FILTER (NOT has_ids) AS missing_ids,
    count(*) FILTER (NOT has_score) AS null_scores,
    count(*) FILTER (NOT (has_ids AND has_score)) AS bad_rows,
    if(bad_rows = 0, 'PASS', if(50 * bad_rows <= rows_received, 'WARN', 'FAIL')) AS status
FROM arrivals
GROUP BY load_day
