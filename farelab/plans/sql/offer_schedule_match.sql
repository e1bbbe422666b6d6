WITH {offers},
direct AS (
    SELECT flight_number, dayofweek(travel_date) + 1 AS dow
    FROM offers WHERE leg_count = 1 AND flight_number IS NOT NULL
),
known AS (SELECT DISTINCT flight_number FROM flight_schedule WHERE flight_number IS NOT NULL),
days AS (
    SELECT DISTINCT flight_number, unnest(days_of_week) AS day
    FROM flight_schedule WHERE flight_number IS NOT NULL
)
SELECT o.flight_number, count(*) AS offers,
    bool_or(k.flight_number IS NOT NULL) AS scheduled,
    count(d.flight_number) AS offers_on_scheduled_day
FROM direct o
LEFT JOIN known k ON o.flight_number = k.flight_number
LEFT JOIN days d ON o.flight_number = d.flight_number AND o.dow = d.day
GROUP BY o.flight_number
