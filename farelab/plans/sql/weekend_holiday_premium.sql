WITH {offers},
holiday_dates AS (SELECT DISTINCT holiday_date FROM holidays)
SELECT route,
    CASE WHEN travel_date IN (SELECT holiday_date FROM holiday_dates) THEN 'holiday'
         WHEN dayofweek(travel_date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
    count(*) AS offers, avg(price) AS avg_price
FROM offers WHERE currency = 'INR' AND price IS NOT NULL
GROUP BY ALL
