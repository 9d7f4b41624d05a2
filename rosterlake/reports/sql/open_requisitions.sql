SELECT coalesce(department, '') AS department, coalesce(location, '') AS location,
    count(*) AS open_requisitions, min(opened_date) AS oldest_opened_date
FROM ${silver_requisitions}
WHERE lower(status) = 'open'
GROUP BY ALL
