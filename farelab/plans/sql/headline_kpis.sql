WITH {silver}, {windows}
SELECT count(DISTINCT route) AS routes, count(DISTINCT airline) AS airlines,
    avg(avg_price) AS avg_fare, sum(fare_event_count) AS window_event_total,
    sum(fare_event_count) FILTER (WHERE epoch_us(window_start) % 900000000 = 0) AS event_count
FROM windows
