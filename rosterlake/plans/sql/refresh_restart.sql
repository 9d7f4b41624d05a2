SELECT 'stopped' AS phase, * FROM ${engagement_vs_attrition}
UNION ALL (
    WITH hris_employees AS ${delivered_employees}, survey_engagement AS ${delivered_survey}
    SELECT 'resumed', * FROM ${engagement_vs_attrition}
)
