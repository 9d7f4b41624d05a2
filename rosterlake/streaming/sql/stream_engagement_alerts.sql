-- The stream ends where the batch report does.
SELECT * FROM ${engagement_alerts}
