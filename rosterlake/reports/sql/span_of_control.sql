SELECT department_name, count(DISTINCT manager_id) AS managers, count(*) AS direct_reports,
    direct_reports / managers AS avg_span,
    list_max(map_values(histogram(manager_id)))::BIGINT AS max_span
FROM ${dated_snapshot}
WHERE snapshot_date = DATE '2025-12-31' AND headcount_flag = 1 AND manager_id IS NOT NULL
GROUP BY ROLLUP (department_name)
HAVING count(*) > 0
