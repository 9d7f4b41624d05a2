WITH hris_employees AS ${delivered_employees}, survey_engagement AS ${delivered_survey},
versions AS ${assignment_versions},
-- A version is named by its employee and its first day. The fallback has no first day.
months AS (
    SELECT s.* REPLACE (coalesce(v.department, s.department_name) AS department_name),
        effective_from, year, quarter_name
    FROM ${fact_employee_snapshot} s
    JOIN ${dim_date} ON full_date = snapshot_date
    LEFT JOIN versions v ON v.employee_id = s.employee_id AND snapshot_date >= effective_from
        AND snapshot_date < coalesce(effective_to, DATE 'infinity')
), answers AS (
    SELECT a.employee_id, effective_from, quarter_name
    FROM ${fact_survey} a
    JOIN ${dim_date} ON full_date = survey_date
    LEFT JOIN versions v ON v.employee_id = a.employee_id AND survey_date >= effective_from
        AND survey_date < coalesce(effective_to, DATE 'infinity')
), answered AS (
    SELECT m.quarter_name, department_name, count(a.employee_id) AS answers
    FROM (SELECT DISTINCT quarter_name, department_name, employee_id, effective_from FROM months) m
    LEFT JOIN answers a ON a.quarter_name = m.quarter_name AND a.employee_id = m.employee_id
        AND a.effective_from IS NOT DISTINCT FROM m.effective_from
    GROUP BY ALL
), quarters AS (
    SELECT year, quarter_name, department_name,
        count(*) FILTER (termination_flag = 1) AS terminations,
        count(*) FILTER (voluntary_termination_flag = 1) AS voluntary_terminations,
        count(*) FILTER (headcount_flag = 1) AS heads,
        count(DISTINCT snapshot_date) AS dates,
        count(DISTINCT (employee_id, effective_from)) AS versions
    FROM months
    GROUP BY ALL
)
SELECT year, quarter_name, department_name, terminations, voluntary_terminations,
    (20 * heads + dates) // (2 * dates) / 10 AS avg_monthly_headcount,
    (2000 * voluntary_terminations * dates + heads) // nullif(2 * heads, 0) / 10
        AS quarterly_voluntary_attrition_pct,
    versions, answers
FROM quarters JOIN answered USING (quarter_name, department_name)
