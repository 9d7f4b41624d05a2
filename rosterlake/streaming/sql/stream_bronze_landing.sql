WITH landed AS (
    SELECT target_table AS feed_name, dw_source_file AS file_name, count(*) AS records
    FROM ${bronze_ingest}
    GROUP BY ALL
)
SELECT feed_name, file_name, coalesce(any_value(records), 0) AS rows_landed,
    count(*) FILTER (line_no <> 1) - rows_landed AS rows_rejected
FROM extract_lines
LEFT JOIN landed USING (feed_name, file_name)
GROUP BY feed_name, file_name
