WITH {offers},
obs AS (
    SELECT route, travel_date, flight_number, travel_class, currency, scrape_timestamp, min(price) AS price
    FROM offers WHERE price IS NOT NULL AND flight_number IS NOT NULL
    GROUP BY ALL
),
lagged AS (
    SELECT *, lag(price) OVER (PARTITION BY route, travel_date, flight_number, travel_class, currency
                               ORDER BY scrape_timestamp) AS previous_price
    FROM obs
)
SELECT route, CAST(scrape_timestamp AS DATE) AS scrape_date, count(*) AS observations,
    count(*) FILTER (WHERE previous_price IS NOT NULL AND 100 * (price - previous_price) >= 20 * previous_price)
        AS surges,
    count(*) FILTER (WHERE previous_price IS NOT NULL AND 100 * (price - previous_price) >= 20 * previous_price)
        / count(*) AS surge_rate
FROM lagged GROUP BY ALL
