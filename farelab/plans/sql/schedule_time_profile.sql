WITH flights AS (
    SELECT DISTINCT airline, flight_number,
        nullif(array_to_string(list_transform(string_split(trim(source_city, E' \t\n\r\x0B\x0C'), ' '),
            lambda w: upper(w[1]) || lower(w[2:])), ' '), '') AS src,
        nullif(array_to_string(list_transform(string_split(trim(destination_city, E' \t\n\r\x0B\x0C'), ' '),
            lambda w: upper(w[1]) || lower(w[2:])), ' '), '') AS dst,
        departure_hour, arrival_hour
    FROM flight_schedule
),
ends AS (
    SELECT src AS city, departure_hour AS hour, 1 AS d, 0 AS a FROM flights
    UNION ALL
    SELECT dst, arrival_hour, 0, 1 FROM flights
)
SELECT city, hour, sum(d) AS departures, sum(a) AS arrivals
FROM ends WHERE city IS NOT NULL AND hour BETWEEN 0 AND 23
GROUP BY ALL
