WITH firsts AS ${stage_dates}
SELECT department_name, now.place AS stage_order, now.stage, count(*) AS candidates,
    avg(now.reached - before.reached) AS avg_days_waited,
    max(now.reached - before.reached)::INTEGER AS max_days_waited
FROM ${fact_recruitment} a
JOIN firsts now ON now.candidate_id = a.candidate_id
JOIN firsts before ON before.candidate_id = a.candidate_id AND before.place = now.place - 1
WHERE now.reached >= before.reached
GROUP BY ALL
