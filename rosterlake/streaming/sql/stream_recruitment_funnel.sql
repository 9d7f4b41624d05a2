-- The stream ends where the batch report does.
SELECT * EXCLUDE (year) FROM ${funnel_counts}
