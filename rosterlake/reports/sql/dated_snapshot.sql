-- Snapshot rows with their quarter and the employee's attributes.
SELECT s.*, e.* EXCLUDE (employee_id), year, quarter_name, year * 4 + quarter - 1 AS quarter_no
FROM ${fact_employee_snapshot} s
JOIN ${silver_employees} e USING (employee_id)
JOIN ${dim_date} ON full_date = snapshot_date
