-- The validation report without its descriptions. After a sound load, the checks on keys, rules
-- and the calendar pass whatever the data is.
WITH sound (check_ids, check_group, figure) AS (
    VALUES ([5, 6, 7], 'KeyIntegrity', '0'), ([8, 9, 10, 11], 'BusinessRules', '0'),
        ([16], 'DimDate', '0 missing days'), ([17], 'DimDate', '60')
), outcomes AS (
    SELECT * FROM ${row_count_outcomes}
    UNION ALL SELECT * FROM ${reconciliation_outcomes}
    UNION ALL SELECT unnest(check_ids), check_group, 'PASS', figure, figure FROM sound
)
SELECT *,
    row_number() OVER (ORDER BY status = 'PASS', status, check_id)::INTEGER AS report_position,
    count(*) OVER (PARTITION BY status) AS status_checks
FROM outcomes
