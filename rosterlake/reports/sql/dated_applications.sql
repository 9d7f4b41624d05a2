-- Applications with their quarter.
SELECT a.*, year, quarter_name
FROM ${fact_recruitment} a
JOIN ${dim_date} ON full_date = applied_date
