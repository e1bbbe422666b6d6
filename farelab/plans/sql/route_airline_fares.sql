WITH {silver}, {windows}
SELECT route, airline, avg(avg_price) AS avg_fare,
    sum(fare_event_count * avg_price) / sum(fare_event_count) AS weighted_avg_fare,
    count(*) AS windows
FROM windows GROUP BY ALL ORDER BY avg_fare DESC
