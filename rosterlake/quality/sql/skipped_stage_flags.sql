WITH stages (stage, place) AS (
    VALUES ('Applied', 1), ('Phone Screen', 2), ('Onsite', 3), ('Offer', 4), ('Hired', 5)
), firsts AS ${stage_dates}, examined AS (
    SELECT candidate_id, furthest_stage,
        coalesce((
            SELECT string_agg(s.stage, ',' ORDER BY s.place) FROM stages s
            WHERE s.place < furthest.place AND NOT EXISTS (
                SELECT 1 FROM firsts f WHERE f.candidate_id = c.candidate_id AND f.place = s.place
            )
        ), '') AS skipped_stages,
        EXISTS (
            SELECT 1 FROM firsts a JOIN firsts b USING (candidate_id)
            WHERE a.candidate_id = c.candidate_id AND a.place > b.place AND a.reached < b.reached
        ) AS out_of_order
    FROM ${silver_candidates} c
    JOIN stages furthest ON furthest.stage = furthest_stage
)
SELECT * FROM examined WHERE skipped_stages <> '' OR out_of_order
