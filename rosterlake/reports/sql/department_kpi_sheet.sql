WITH months AS (
    SELECT *, snapshot_date = max(snapshot_date) OVER (PARTITION BY quarter_no, department_name)
        AND headcount_flag = 1 AS closes
    FROM ${dated_snapshot}
    WHERE year <= 2025
), staff AS (
    SELECT quarter_no, department_name,
        sum(headcount_flag)::BIGINT AS headcount,
        count(*) FILTER (closes) AS current_headcount,
        count(DISTINCT manager_id) FILTER (closes) AS managers,
        count(manager_id) FILTER (closes) / nullif(managers, 0) AS span_of_control,
        avg(tenure_days) FILTER (closes) / 365.25 AS average_tenure_years,
        sum(headcount_flag) / count(DISTINCT snapshot_date) AS avg_monthly_headcount,
        nullif(headcount, 0) AS heads,
        count(DISTINCT snapshot_date) AS dates,
        sum(new_hire_flag)::BIGINT AS new_hires,
        sum(termination_flag)::BIGINT AS terminations,
        sum(voluntary_termination_flag)::BIGINT AS voluntary_terminations
    FROM months
    GROUP BY 1, 2
), staff_before AS (
    SELECT quarter_no + 4 AS quarter_no, department_name, current_headcount AS prior_headcount,
        voluntary_terminations * dates / heads AS attrition_prior_year
    FROM staff
    WHERE quarter_no // 4 < 2025
), openings AS (
    SELECT year * 4 + quarter - 1 AS quarter_no, coalesce(department, '') AS department_name,
        count(*) FILTER (lower(status) = 'open' OR closed_date > full_date) AS open_requisitions
    FROM ${silver_requisitions}
    JOIN ${dim_date} ON opened_date <= full_date
        AND (lower(status) = 'open' OR closed_date >= date_trunc('quarter', full_date))
    WHERE is_month_end AND month % 3 = 0 AND year <= 2025
    GROUP BY 1, 2
), hiring AS (
    SELECT year * 4 + quarter(a.applied_date) - 1 AS quarter_no, department_name,
        count(*) AS applicants,
        sum(reached_phone_screen_flag)::BIGINT AS reached_phone_screen,
        sum(reached_onsite_flag)::BIGINT AS reached_onsite,
        sum(reached_offer_flag)::BIGINT AS reached_offer,
        sum(hired_flag)::BIGINT AS hires,
        avg(time_to_fill_days) AS avg_time_to_fill_days,
        avg(furthest_stage_date - a.applied_date)
            FILTER (hired_flag = 1 AND furthest_stage_date >= a.applied_date)
            AS avg_time_to_hire_days
    FROM ${dated_applications} a
    JOIN ${silver_candidates} USING (candidate_id)
    GROUP BY 1, 2
), mood AS (
    SELECT quarter_no, department_name, avg(engagement) AS avg_engagement,
        avg(manager_score) AS manager_effectiveness, avg(enps_points) AS enps,
        count(DISTINCT employee_id) AS respondents
    FROM ${scored_answers}
    GROUP BY 1, 2
), mood_before AS (
    SELECT quarter_no + 2 AS quarter_no, department_name, avg_engagement AS engagement_2q_ago
    FROM mood
)
SELECT quarter_no // 4 || '-Q' || quarter_no % 4 + 1 AS quarter_name, department_name,
    headcount, current_headcount, prior_headcount,
    (current_headcount - prior_headcount) / nullif(prior_headcount, 0) AS headcount_growth,
    average_tenure_years, avg_monthly_headcount, new_hires, terminations, voluntary_terminations,
    terminations * dates / heads AS overall_attrition,
    (terminations - voluntary_terminations) * dates / heads AS involuntary_attrition,
    voluntary_terminations * dates / heads AS voluntary_attrition,
    attrition_prior_year,
    100 * (voluntary_attrition - attrition_prior_year) AS attrition_change_pp,
    managers, span_of_control, open_requisitions,
    applicants, reached_phone_screen, reached_onsite, reached_offer, hires,
    reached_phone_screen / applicants AS applicant_to_phone,
    reached_onsite / nullif(reached_phone_screen, 0) AS phone_to_onsite,
    reached_offer / nullif(reached_onsite, 0) AS onsite_to_offer,
    hires / nullif(reached_offer, 0) AS offer_to_hire,
    offer_to_hire AS offer_acceptance,
    hires / applicants AS hire_rate,
    avg_time_to_fill_days, avg_time_to_hire_days, avg_engagement, engagement_2q_ago,
    CASE WHEN avg_engagement < 3 THEN '⚠ At Risk' WHEN avg_engagement >= 3 THEN 'Healthy' END
        AS alert_flag,
    manager_effectiveness, enps, respondents,
    respondents / nullif(avg_monthly_headcount, 0) AS response_rate
FROM staff
FULL JOIN staff_before USING (quarter_no, department_name)
FULL JOIN openings USING (quarter_no, department_name)
FULL JOIN hiring USING (quarter_no, department_name)
FULL JOIN mood USING (quarter_no, department_name)
FULL JOIN mood_before USING (quarter_no, department_name)
WHERE quarter_no // 4 <= 2026
