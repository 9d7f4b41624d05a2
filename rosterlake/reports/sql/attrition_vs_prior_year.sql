WITH now AS ${department_quarters},
    before AS (SELECT * REPLACE (quarter_no + 4 AS quarter_no) FROM now)
SELECT quarter_no // 4 || '-Q' || quarter_no % 4 + 1 AS quarter_name, department_name,
    now.resignations AS voluntary_terminations, now.rate AS voluntary_attrition,
    before.rate AS attrition_prior_year, 100 * (now.rate - before.rate) AS change_pp
FROM now
FULL JOIN before USING (department_name, quarter_no)
WHERE quarter_no // 4 <= 2025
