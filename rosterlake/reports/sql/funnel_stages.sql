WITH steps AS (
    SELECT department_name, unnest([1, 2, 3, 4, 5]) AS stage_order,
        unnest(['Applied', 'Phone Screen', 'Onsite', 'Offer', 'Hired']) AS stage,
        unnest([1, reached_phone_screen_flag, reached_onsite_flag, reached_offer_flag, hired_flag])
            AS reached
    FROM ${fact_recruitment}
), stages AS (
    SELECT * EXCLUDE (reached), sum(reached)::BIGINT AS candidates, avg(reached) AS share
    FROM steps
    GROUP BY ALL
)
SELECT * EXCLUDE (share),
    candidates - lead(candidates) OVER (PARTITION BY department_name ORDER BY stage_order)
        AS stopped_here,
    share AS share_of_applicants
FROM stages
