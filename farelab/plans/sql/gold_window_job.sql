WITH {silver}, {windows}
SELECT window_start, window_end, airline, source_city, destination_city, route, fare_event_count,
    avg_price, min_price, max_price, avg_duration
FROM windows
WHERE window_end <= (SELECT max(event_time) FROM silver) - INTERVAL 10 MINUTE
