SELECT
    d::DATE AS date, strftime(d, '%Y%m%d')::INT AS date_key, year(d)::INT AS year, quarter(d)::INT AS quarter,
    month(d)::INT AS month, monthname(d) AS month_name, week(d)::INT AS week, day(d)::INT AS day,
    dayofweek(d)::INT AS day_of_week, strftime(d, '%a') AS day_name, isodow(d) > 5 AS is_weekend,
    'Q' || quarter(d) AS quarter_name
FROM range(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days(d)
