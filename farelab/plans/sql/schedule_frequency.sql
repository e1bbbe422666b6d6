WITH cities AS (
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
)
SELECT airline, src || '-' || dst AS route, day_of_week, count(*) AS flights
FROM days WHERE day_of_week BETWEEN 1 AND 7
GROUP BY ALL
