WITH e AS ${silver_employees}
SELECT d.*,
    (SELECT count(*) FROM e
     WHERE hire_date <= full_date AND (termination_date IS NULL OR termination_date > full_date))
        AS headcount,
    (SELECT count(*) FROM e WHERE hire_date = full_date) AS new_hires,
    (SELECT count(*) FROM e WHERE termination_date = full_date) AS terminations
FROM ${dim_date} d
