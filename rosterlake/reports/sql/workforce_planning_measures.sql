WITH month_ends AS (
    SELECT snapshot_date, department_name, location_name, level_name, manager_id, true AS is_person
    FROM ${dated_snapshot}
    WHERE headcount_flag = 1 AND year <= 2025
    UNION ALL
    SELECT full_date, coalesce(department, ''), coalesce(location, ''), coalesce(level, ''), NULL, false
    FROM ${silver_requisitions}
    JOIN ${dim_date} ON opened_date <= full_date AND (lower(status) = 'open' OR closed_date > full_date)
    WHERE is_month_end AND year <= 2025
)
SELECT snapshot_date, department_name, location_name, level_name,
    count(*) FILTER (is_person) AS headcount,
    count(*) FILTER (NOT is_person) AS open_requisitions,
    count(manager_id) AS direct_reports,
    count(DISTINCT manager_id) AS managers,
    direct_reports / nullif(managers, 0) AS avg_span
FROM month_ends
GROUP BY snapshot_date, CUBE (department_name, location_name, level_name)
