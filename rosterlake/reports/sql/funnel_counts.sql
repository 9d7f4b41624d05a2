SELECT year, quarter_name, department_name, count(*) AS applicants,
    count(*) FILTER (reached_phone_screen_flag = 1) AS reached_phone_screen,
    count(*) FILTER (reached_onsite_flag = 1) AS reached_onsite,
    count(*) FILTER (reached_offer_flag = 1) AS reached_offer,
    count(*) FILTER (hired_flag = 1) AS hired,
    avg(time_to_fill_days) AS avg_time_to_fill_days
FROM ${dated_applications}
GROUP BY ALL
