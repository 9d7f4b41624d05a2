WITH answers AS (
    SELECT *,
        (4 * year(termination_date) + quarter(termination_date) - 1 - quarter_no)::INTEGER
            AS quarters_before,
        avg(score) FILTER (termination_date IS NULL)
            OVER (PARTITION BY department_name, survey_date) AS benchmark
    FROM ${scored_answers}
    WHERE engagement IS NOT NULL
)
SELECT department_name, quarters_before, count(DISTINCT employee_id) AS leavers,
    count(*) AS answers, avg(score) AS leaver_score, avg(benchmark) AS stayer_score
FROM answers
WHERE starts_with(termination_reason, 'Voluntary') AND quarters_before BETWEEN 0 AND 4
    AND benchmark IS NOT NULL
GROUP BY ALL
