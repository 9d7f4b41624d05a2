SELECT department_name, location_name, snapshot_date AS latest_snapshot,
    sum(headcount_flag)::BIGINT AS current_headcount,
    avg(tenure_days) FILTER (headcount_flag = 1) / 365.25 AS average_tenure_years
FROM ${fact_employee_snapshot}
WHERE snapshot_date <= DATE '2025-12-31'
GROUP BY snapshot_date, ROLLUP (department_name, location_name)
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY department_name, location_name)
