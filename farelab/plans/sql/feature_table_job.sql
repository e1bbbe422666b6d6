WITH {silver}
SELECT airline, source_city, destination_city, departure_time, total_stops, duration,
    CAST(travel_date - CAST(event_time AS DATE) AS INTEGER) AS days_to_departure,
    CAST(month(travel_date) AS INTEGER) AS travel_month,
    CAST(dayofweek(travel_date) + 1 AS INTEGER) AS travel_day_of_week,
    price
FROM silver
WHERE travel_date - CAST(event_time AS DATE) >= 0
