SELECT
    d::DATE AS calendar_date, isodow(d) AS day_of_week, year(d) AS "year",
    strftime(d, '%U')::BIGINT AS week_number, day(d) AS "day",
    quarter(d)::VARCHAR AS quarter_number, month(d) AS "month", monthname(d) AS month_name,
    dayname(d) AS day_of_week_name, isodow(d) <= 5 AS is_weekday, day(last_day(d)) AS days_in_month
FROM generate_series(DATE '2025-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(d)
