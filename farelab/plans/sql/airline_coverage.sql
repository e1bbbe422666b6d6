WITH cities AS (
    SELECT airline,
        nullif(array_to_string(list_transform(string_split(trim(source_city, E' \t\n\r\x0B\x0C'), ' '),
            lambda w: upper(w[1]) || lower(w[2:])), ' '), '') AS src,
        nullif(array_to_string(list_transform(string_split(trim(destination_city, E' \t\n\r\x0B\x0C'), ' '),
            lambda w: upper(w[1]) || lower(w[2:])), ' '), '') AS dst
    FROM flight_schedule
),
served AS (
    SELECT DISTINCT airline, src, dst FROM cities
    WHERE airline IS NOT NULL AND src IS NOT NULL AND dst IS NOT NULL
)
SELECT airline, count(*) AS routes,
    count(*) / (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM served)) AS route_share
FROM served GROUP BY airline
