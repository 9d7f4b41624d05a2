-- Answers with their quarter, the employee's attributes, and what each adds to the three survey
-- KPIs. Every KPI is the plain mean of its column.
SELECT a.*, e.* EXCLUDE (employee_id), year, quarter_name, year * 4 + quarter - 1 AS quarter_no,
    CASE WHEN category <> 'eNPS (0-10)' THEN score END AS engagement,
    CASE WHEN category = 'Manager Effectiveness' THEN score END AS manager_score,
    CASE WHEN category = 'eNPS (0-10)' THEN 100 * ((score > 8)::INTEGER - (score < 7)::INTEGER) END
        AS enps_points
FROM ${fact_survey} a
JOIN ${silver_employees} e USING (employee_id)
JOIN ${dim_date} ON full_date = survey_date
