WITH c AS (
    SELECT *,
        coalesce(list_position(['Phone Screen', 'Onsite', 'Offer', 'Hired'], furthest_stage), 0)
            AS steps
    FROM ${silver_candidates}
    WHERE department || source IS NOT NULL AND year(applied_date) BETWEEN 2022 AND 2026
)
SELECT candidate_id, req_id, department AS department_name, source AS source_name, applied_date,
    furthest_stage, final_status, rejection_reason,
    (steps >= 4)::INTEGER AS hired_flag,
    (steps >= 1)::INTEGER AS reached_phone_screen_flag,
    (steps >= 2)::INTEGER AS reached_onsite_flag,
    (steps >= 3)::INTEGER AS reached_offer_flag,
    (SELECT (closed_date - opened_date)::INTEGER FROM ${silver_requisitions} r
     WHERE r.req_id = c.req_id AND c.steps = 4) AS time_to_fill_days
FROM c
