WITH {offers},
obs AS (
    SELECT route, travel_date, flight_number, travel_class, currency, scrape_timestamp, min(price) AS price
    FROM offers WHERE price IS NOT NULL AND flight_number IS NOT NULL
    GROUP BY ALL
)
SELECT route, travel_date, flight_number, travel_class, currency,
    max(scrape_timestamp) AS scrape_timestamp, arg_max(price, scrape_timestamp) AS price,
    count(*) AS observations
FROM obs GROUP BY ALL
