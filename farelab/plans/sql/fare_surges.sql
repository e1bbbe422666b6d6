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
SELECT route, travel_date, flight_number, travel_class, currency, scrape_timestamp, price, previous_price,
    price - previous_price AS price_change,
    CASE WHEN previous_price <> 0 THEN 100.0 * (price - previous_price) / previous_price END
        AS price_change_percent,
    coalesce(previous_price IS NOT NULL AND 100 * (price - previous_price) >= 20 * previous_price, false)
        AS surge_flag
FROM lagged
