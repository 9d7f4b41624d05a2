SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_sk, full_date,
    year(full_date)::INTEGER AS year,
    quarter(full_date)::INTEGER AS quarter,
    year(full_date) || '-Q' || quarter(full_date) AS quarter_name,
    month(full_date)::INTEGER AS month,
    monthname(full_date) AS month_name,
    day(full_date + 1) = 1 AS is_month_end
FROM (SELECT DATE '2022-01-01' + range::INTEGER AS full_date FROM range(1826))
