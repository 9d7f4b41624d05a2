-- The stream ends where the batch load does.
SELECT * FROM ${silver_employees}
