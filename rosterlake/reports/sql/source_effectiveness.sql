SELECT source_name, department_name, count(*) AS applicants,
    count(*) FILTER (furthest_stage = 'Hired') AS hires,
    (20000 * hires + applicants) // (2 * applicants) / 100 AS applicant_to_hire_pct
FROM ${fact_recruitment}
GROUP BY source_name, department_name
