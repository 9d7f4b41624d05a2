WITH e AS ${silver_employees}, r AS ${silver_requisitions}, c AS ${silver_candidates},
labels (table_name, label_kind, original_label) AS (
    SELECT 'hris_employees', 'department', department FROM e
    UNION ALL SELECT 'hris_employees', 'location', location FROM e
    UNION ALL SELECT 'ats_requisitions', 'department', department FROM r
    UNION ALL SELECT 'ats_requisitions', 'location', location FROM r
    UNION ALL SELECT 'ats_candidates', 'department', department FROM c
    UNION ALL SELECT 'ats_candidates', 'rejection_reason', rejection_reason FROM c
    UNION ALL SELECT 'survey_engagement', 'department', department FROM ${silver_survey}
)
SELECT labels.*, coalesce(standard_name, original_label) AS standard_label,
    standard_name IS NOT NULL AS mapped, count(*) AS row_count
FROM labels
LEFT JOIN ${standard_names} names
    ON names.label_kind = labels.label_kind AND spelling = lower(original_label)
WHERE original_label IS NOT NULL
GROUP BY ALL
