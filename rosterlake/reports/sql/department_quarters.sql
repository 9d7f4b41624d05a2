-- Unrounded workforce figures per department and quarter, up to the reporting date.
WITH months AS (
    SELECT department_name, quarter_no, snapshot_date, sum(headcount_flag) AS heads,
        sum(voluntary_termination_flag) AS resigned
    FROM ${dated_snapshot}
    WHERE snapshot_date <= DATE '2025-12-31'
    GROUP BY ALL
)
SELECT department_name, quarter_no, arg_max(heads, snapshot_date)::BIGINT AS closing,
    avg(heads) AS average, sum(resigned)::BIGINT AS resignations,
    sum(resigned) * count(*) / nullif(sum(heads), 0) AS rate
FROM months
GROUP BY ALL
