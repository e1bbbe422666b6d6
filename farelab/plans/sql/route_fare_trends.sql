WITH {silver},
daily AS (
    SELECT travel_date, airline, source_city, destination_city, route,
        count(*) AS total_fare_events, avg(price) AS avg_price
    FROM silver GROUP BY ALL
),
per_day AS (
    SELECT route, travel_date, sum(total_fare_events) AS fare_events,
        sum(total_fare_events * avg_price) AS weighted
    FROM daily WHERE route IS NOT NULL AND travel_date IS NOT NULL GROUP BY ALL
),
trend AS (
    SELECT route, travel_date, fare_events, weighted / fare_events AS avg_price,
        sum(weighted) OVER w7 / sum(fare_events) OVER w7 AS trailing_7d_avg
    FROM per_day
    WINDOW w7 AS (PARTITION BY route ORDER BY travel_date
                  RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
)
SELECT route, travel_date, fare_events, avg_price,
    lag(avg_price) OVER (PARTITION BY route ORDER BY travel_date) AS previous_avg_price,
    avg_price - lag(avg_price) OVER (PARTITION BY route ORDER BY travel_date) AS change,
    trailing_7d_avg
FROM trend
