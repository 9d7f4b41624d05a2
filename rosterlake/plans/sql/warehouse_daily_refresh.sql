WITH hris_employees AS ${delivered_employees},
    ats_requisitions AS ${delivered_requisitions},
    ats_candidates AS ${delivered_candidates},
    survey_engagement AS ${delivered_survey}
SELECT unnest(['bronze', 'silver']) AS layer, table_name AS object_name,
    unnest([rows_read, rows_loaded]) AS row_count
FROM ${load_silver}
UNION ALL
SELECT 'gold', table_name, rows_loaded FROM ${load_gold}
UNION ALL
SELECT 'view', view_name, row_count FROM ${publish_views}
UNION ALL
SELECT 'validation', status, count(check_id)
FROM unnest(['PASS', 'WARN', 'FAIL']) statuses (status)
LEFT JOIN ${check_outcomes} USING (status)
GROUP BY status
