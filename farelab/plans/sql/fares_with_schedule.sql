WITH {silver},
cities AS (
    SELECT airline, flight_number, days_of_week,
        nullif(array_to_string(list_transform(string_split(trim(source_city, E' \t\n\r\x0B\x0C'), ' '),
            lambda w: upper(w[1]) || lower(w[2:])), ' '), '') AS src,
        nullif(array_to_string(list_transform(string_split(trim(destination_city, E' \t\n\r\x0B\x0C'), ' '),
            lambda w: upper(w[1]) || lower(w[2:])), ' '), '') AS dst
    FROM flight_schedule
),
days AS (
    SELECT DISTINCT airline, src, dst, flight_number, unnest(days_of_week) AS day_of_week
    FROM cities
    WHERE airline IS NOT NULL AND src IS NOT NULL AND dst IS NOT NULL AND flight_number IS NOT NULL
),
counts AS (
    SELECT airline, src, dst, day_of_week, count(*) AS n FROM days
    WHERE day_of_week BETWEEN 1 AND 7 GROUP BY ALL
),
fares AS (
    SELECT event_id, travel_date, airline, route,
        nullif(array_to_string(list_transform(string_split(trim(source_city, E' \t\n\r\x0B\x0C'), ' '),
            lambda w: upper(w[1]) || lower(w[2:])), ' '), '') AS src,
        nullif(array_to_string(list_transform(string_split(trim(destination_city, E' \t\n\r\x0B\x0C'), ' '),
            lambda w: upper(w[1]) || lower(w[2:])), ' '), '') AS dst,
        dayofweek(travel_date) + 1 AS dow
    FROM silver
)
SELECT f.event_id, f.travel_date, f.airline, f.route, coalesce(c.n, 0) AS scheduled_flights
FROM fares f LEFT JOIN counts c
    ON f.airline = c.airline AND f.src = c.src AND f.dst = c.dst AND f.dow = c.day_of_week
