SELECT department_name, tenure_band, band_order, count(*) AS exits,
    sum(voluntary_termination_flag)::BIGINT AS voluntary_exits
FROM ${fact_employee_snapshot}
ASOF JOIN (VALUES (0, '<1yr', 1), (366, '1-2yr', 2), (731, '2-3yr', 3), (1096, '3yr+', 4))
    bands (from_day, tenure_band, band_order) ON tenure_days >= from_day
WHERE termination_flag = 1
GROUP BY ALL
