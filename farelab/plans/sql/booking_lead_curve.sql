WITH rows AS (
    SELECT
        array_to_string(list_transform(string_split(trim(source_city, E' \t\n\r\x0B\x0C'), ' '),
            lambda w: upper(w[1]) || lower(w[2:])), ' ')
        || '-' ||
        array_to_string(list_transform(string_split(trim(destination_city, E' \t\n\r\x0B\x0C'), ' '),
            lambda w: upper(w[1]) || lower(w[2:])), ' ') AS route,
        CAST(journey_date - CAST(timezone('UTC', booked_at) AS DATE) AS INTEGER) AS lead_days,
        price
    FROM bookings
)
SELECT route, lead_days, count(*) AS bookings, avg(price) AS avg_price,
    min(price) AS min_price, max(price) AS max_price
FROM rows
WHERE price IS NOT NULL AND lead_days >= 0 AND route IS NOT NULL
GROUP BY ALL
