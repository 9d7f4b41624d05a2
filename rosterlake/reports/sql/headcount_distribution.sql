WITH members AS (
    SELECT unnest(['department', 'location', 'job_level']) AS dimension,
        unnest([department_name, location_name, level_name]) AS member_name,
        count(*) OVER () AS everyone
    FROM ${fact_employee_snapshot}
    WHERE snapshot_date = DATE '2025-12-31' AND headcount_flag = 1
)
SELECT dimension, member_name, count(*) AS headcount, count(*) / max(everyone) AS headcount_share
FROM members
GROUP BY ALL
