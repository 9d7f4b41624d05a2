WITH versions AS (
    SELECT *, false AS is_new FROM ${gold_records}
    UNION ALL (
        WITH hris_employees AS ${delivered_employees},
            ats_requisitions AS ${delivered_requisitions},
            ats_candidates AS ${delivered_candidates},
            survey_engagement AS ${delivered_survey}
        SELECT *, true FROM ${gold_records}
    )
)
SELECT table_name, record_key, snapshot_date,
    CASE WHEN count(*) = 2 THEN 'update' WHEN bool_or(is_new) THEN 'insert' ELSE 'delete' END
        AS merge_action
FROM versions
GROUP BY 1, 2, 3
HAVING count(DISTINCT content) = count(*)
