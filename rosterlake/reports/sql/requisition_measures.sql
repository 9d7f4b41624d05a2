SELECT req_id, status, opened_date, count(candidate_id) AS applicants,
    count(*) FILTER (reached_onsite_flag = 1) AS reached_onsite,
    count(*) FILTER (reached_offer_flag = 1) AS reached_offer,
    count(*) FILTER (hired_flag = 1) AS hires,
    avg(hired_flag) AS hire_rate,
    max(time_to_fill_days) AS time_to_fill_days
FROM ${silver_requisitions}
FULL JOIN ${fact_recruitment} USING (req_id)
WHERE req_id IS NOT NULL
GROUP BY ALL
