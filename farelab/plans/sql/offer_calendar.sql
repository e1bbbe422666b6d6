WITH {searches},
holiday_dates AS (SELECT DISTINCT holiday_date FROM holidays)
SELECT path, travel_date, CAST(scrape_timestamp AS DATE) AS scrape_date,
    CAST(travel_date - CAST(scrape_timestamp AS DATE) AS INTEGER) AS days_left,
    dayname(travel_date) AS day_of_week,
    dayofweek(travel_date) IN (0, 6) AS is_weekend,
    travel_date IN (SELECT holiday_date FROM holiday_dates) AS is_holiday
FROM searches
