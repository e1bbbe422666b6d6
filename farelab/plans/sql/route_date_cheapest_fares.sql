WITH {offers},
obs AS (
    SELECT route, travel_date, flight_number, travel_class, currency, scrape_timestamp, min(price) AS price
    FROM offers WHERE price IS NOT NULL AND flight_number IS NOT NULL
    GROUP BY ALL
),
latest AS (
    SELECT route, travel_date, flight_number, currency, arg_max(price, scrape_timestamp) AS price
    FROM obs GROUP BY route, travel_date, flight_number, travel_class, currency
),
ranked AS (
    SELECT *, min(price) OVER (PARTITION BY route, travel_date, currency) AS min_price,
        count(*) OVER (PARTITION BY route, travel_date, currency) AS offer_keys
    FROM latest
)
SELECT route, travel_date, currency, min_price,
    array_to_string(list_sort(list_distinct(list(flight_number))), ', ') AS flight_numbers,
    any_value(offer_keys) AS offer_keys
FROM ranked WHERE price = min_price
GROUP BY route, travel_date, currency, min_price
