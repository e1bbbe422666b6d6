windows AS (
    SELECT
        time_bucket(INTERVAL 5 MINUTE, event_time) - k * INTERVAL 5 MINUTE AS window_start,
        time_bucket(INTERVAL 5 MINUTE, event_time) - k * INTERVAL 5 MINUTE + INTERVAL 15 MINUTE AS window_end,
        airline, source_city, destination_city, route,
        count(*) AS fare_event_count, avg(price) AS avg_price, min(price) AS min_price,
        max(price) AS max_price, avg(duration) AS avg_duration
    FROM silver, (SELECT unnest([0, 1, 2]) AS k) ks
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
