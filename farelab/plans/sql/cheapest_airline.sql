WITH {silver},
per AS (
    SELECT route, airline, avg(price) AS avg_price, count(*) AS fare_events
    FROM silver WHERE route IS NOT NULL AND airline IS NOT NULL GROUP BY ALL
)
SELECT route, airline, avg_price, fare_events FROM per
QUALIFY avg_price = min(avg_price) OVER (PARTITION BY route)
