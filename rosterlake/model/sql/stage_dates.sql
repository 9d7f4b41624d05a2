-- The day on which each candidate first reached each stage.
WITH events AS (
    SELECT trim(candidate_id, ' ') AS candidate_id, trim(stage, ' ') AS stage,
        try_cast(regexp_extract(trim(stage_date, ' '), '^\d{4}-\d\d-\d\d$') AS DATE) AS reached
    FROM ats_stage_events
)
SELECT candidate_id, stage,
    list_position(['Applied', 'Phone Screen', 'Onsite', 'Offer', 'Hired'], stage) AS place,
    min(reached) AS reached
FROM events
WHERE year(reached) > 0 AND place IS NOT NULL
GROUP BY ALL
