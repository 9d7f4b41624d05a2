WITH now AS ${department_quarters},
    before AS (SELECT * REPLACE (quarter_no + 4 AS quarter_no) FROM now)
SELECT quarter_no // 4 || '-Q' || quarter_no % 4 + 1 AS quarter_name, department_name,
    now.closing AS current_headcount, before.closing AS prior_headcount,
    (now.closing - before.closing) / nullif(before.closing, 0) AS headcount_growth
FROM now
FULL JOIN before USING (department_name, quarter_no)
WHERE quarter_no // 4 <= 2025
