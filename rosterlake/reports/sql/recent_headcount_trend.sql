SELECT snapshot_date, quarter_name, sum(headcount_flag)::BIGINT AS headcount,
    sum(new_hire_flag)::BIGINT AS new_hires, sum(termination_flag)::BIGINT AS terminations,
    sum(new_hire_flag - termination_flag)::BIGINT AS net_change
FROM ${dated_snapshot}
WHERE year IN (2024, 2025)
GROUP BY ALL
