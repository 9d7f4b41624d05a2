SELECT * EXCLUDE (avg_time_to_fill_days),
    (2000 * reached_phone_screen + applicants) // (2 * applicants) / 10 AS pct_applicant_to_phone,
    (2000 * reached_onsite + reached_phone_screen) // nullif(2 * reached_phone_screen, 0) / 10
        AS pct_phone_to_onsite,
    (2000 * reached_offer + reached_onsite) // nullif(2 * reached_onsite, 0) / 10
        AS pct_onsite_to_offer,
    (2000 * hired + reached_offer) // nullif(2 * reached_offer, 0) / 10 AS pct_offer_to_hire
FROM ${funnel_counts}
