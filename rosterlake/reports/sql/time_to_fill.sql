WITH fills AS (
    SELECT year, quarter_name, department_name, list(time_to_fill_days) AS days
    FROM ${dated_applications}
    WHERE time_to_fill_days >= 0
    GROUP BY ALL
)
SELECT * EXCLUDE (days), len(days) AS filled_positions, list_avg(days) AS avg_time_to_fill_days,
    list_min(days) AS min_time_to_fill_days, list_max(days) AS max_time_to_fill_days
FROM fills
