SELECT 'hris_employees' AS table_name, (SELECT count(*) FROM hris_employees) AS rows_read,
    count(*) AS rows_loaded, NULL::BIGINT AS null_scores
FROM ${silver_employees}
UNION ALL
SELECT 'ats_requisitions', (SELECT count(*) FROM ats_requisitions), count(*), NULL
FROM ${silver_requisitions}
UNION ALL
SELECT 'ats_candidates', (SELECT count(*) FROM ats_candidates), count(*), NULL
FROM ${silver_candidates}
UNION ALL
SELECT 'survey_engagement', (SELECT count(*) FROM survey_engagement), count(*),
    count(*) - count(score)
FROM ${silver_survey}
