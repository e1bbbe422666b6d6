WITH {silver}, {windows}
SELECT route, sum(fare_event_count) AS window_event_total,
    sum(fare_event_count) FILTER (WHERE epoch_us(window_start) % 900000000 = 0) AS event_count
FROM windows WHERE route IS NOT NULL
GROUP BY route ORDER BY window_event_total DESC, route ASC
