WITH {silver}
SELECT travel_date, airline, source_city, destination_city, route,
    count(*) AS total_fare_events, avg(price) AS avg_price, avg(duration) AS avg_duration
FROM silver
GROUP BY ALL
