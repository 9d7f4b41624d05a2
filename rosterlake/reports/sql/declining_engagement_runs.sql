WITH means AS (
    SELECT department_name, quarter_no, quarter_name, sum(engagement) AS total,
        count(engagement) AS answers
    FROM ${scored_answers}
    WHERE engagement IS NOT NULL
    GROUP BY ALL
), runs AS (
    -- Every quarter that is no decline starts a stretch, of which it is the peak.
    SELECT now.*, count(*) FILTER (higher.quarter_no IS NULL)
        OVER (PARTITION BY now.department_name ORDER BY now.quarter_no) AS stretch
    FROM means now
    LEFT JOIN means higher ON higher.department_name = now.department_name
        AND higher.quarter_no = now.quarter_no - 1
        AND higher.total * now.answers > now.total * higher.answers
)
SELECT department_name, min(quarter_name) AS peak_quarter, max(quarter_name) AS last_quarter,
    count(*)::INTEGER - 1 AS declines,
    arg_min(total / answers, quarter_no) AS peak_engagement,
    arg_max(total / answers, quarter_no) AS last_engagement,
    last_engagement < 3 AS ended_at_risk
FROM runs
GROUP BY department_name, stretch
HAVING count(*) >= 3
