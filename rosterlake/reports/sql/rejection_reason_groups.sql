WITH rejected AS (
    SELECT department_name, furthest_stage,
        coalesce(standard_name, rejection_reason, '') AS reason_group
    FROM ${fact_recruitment}
    LEFT JOIN ${standard_names}
        ON label_kind = 'rejection_reason' AND spelling = lower(rejection_reason)
    WHERE final_status = 'Rejected'
)
SELECT *, count(*) AS rejections,
    count(*) / sum(count(*)) OVER (PARTITION BY department_name, furthest_stage) AS stage_share
FROM rejected
GROUP BY 1, 2, 3
