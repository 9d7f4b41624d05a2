WITH people AS (
    SELECT department, coalesce(termination_date <= DATE '2025-12-31', false) AS exited,
        if(exited, termination_date, DATE '2025-12-31') - hire_date AS service
    FROM ${silver_employees}
    WHERE department IS NOT NULL AND year(hire_date) BETWEEN 2022 AND 2025
), queue AS (
    -- Taking leavers out one at a time multiplies to the same as taking out a day's at once.
    SELECT *, row_number() OVER (PARTITION BY department ORDER BY service DESC, exited) AS remaining
    FROM people
), milestones AS (
    SELECT *, unnest([90, 180, 365, 730, 1095]) AS service_days FROM queue
)
SELECT department, service_days, count(*) AS hires,
    count(*) FILTER (exited AND service <= service_days) AS exits,
    count(*) FILTER (service >= service_days) AS at_risk,
    product(if(exited AND service <= service_days, 1 - 1 / remaining, 1)) AS retention
FROM milestones
GROUP BY ALL
