SELECT year, department_name, source_name, count(*) AS applicants,
    sum(reached_phone_screen_flag)::BIGINT AS reached_phone_screen,
    sum(reached_onsite_flag)::BIGINT AS reached_onsite,
    sum(reached_offer_flag)::BIGINT AS reached_offer,
    sum(hired_flag)::BIGINT AS hires,
    avg(reached_phone_screen_flag) AS applicant_to_phone,
    avg(reached_onsite_flag) FILTER (reached_phone_screen_flag = 1) AS phone_to_onsite,
    avg(reached_offer_flag) FILTER (reached_onsite_flag = 1) AS onsite_to_offer,
    avg(hired_flag) FILTER (reached_offer_flag = 1) AS offer_to_hire,
    offer_to_hire AS offer_acceptance,
    avg(hired_flag) AS hire_rate,
    avg(time_to_fill_days) AS avg_time_to_fill_days
FROM ${dated_applications}
GROUP BY CUBE (year, department_name, source_name)
HAVING count(*) > 0
