SELECT response_id, employee_id, department AS department_name, survey_date, survey_quarter,
    category, score
FROM ${silver_survey}
JOIN (SELECT quarter_name, max(full_date) AS survey_date FROM ${dim_date} GROUP BY ALL)
    ON quarter_name = survey_quarter[:4] || '-Q' || survey_quarter[-1]
WHERE department || category IS NOT NULL
    AND employee_id IN (SELECT employee_id FROM ${silver_employees})
