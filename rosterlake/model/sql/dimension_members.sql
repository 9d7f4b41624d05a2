-- The members of the name dimensions, without their surrogate keys.
WITH e AS ${silver_employees}, r AS ${silver_requisitions}, c AS ${silver_candidates}
SELECT *
FROM (
    SELECT 'dim_department' AS dimension, department AS member_name FROM e
    UNION SELECT 'dim_department', department FROM r
    UNION SELECT 'dim_department', department FROM c
    UNION SELECT 'dim_department', department FROM ${silver_survey}
    UNION SELECT 'dim_location', location FROM e
    UNION SELECT 'dim_location', location FROM r
    UNION SELECT 'dim_job_level', job_level FROM e
    UNION SELECT 'dim_job_level', level FROM r
    UNION SELECT 'dim_recruitment_source', source FROM c
)
WHERE member_name IS NOT NULL
