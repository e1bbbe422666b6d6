WITH {silver},
daily AS (
    SELECT travel_date, airline, source_city, destination_city, route,
        count(*) AS total_fare_events, avg(price) AS avg_price, avg(duration) AS avg_duration
    FROM silver GROUP BY ALL
),
top AS (
    SELECT route FROM daily WHERE route IS NOT NULL GROUP BY route
    ORDER BY sum(total_fare_events) DESC, route ASC LIMIT 1
)
SELECT travel_date, airline, source_city, destination_city, avg_price, avg_duration, total_fare_events
FROM daily JOIN top USING (route)
