SELECT source_airport || '_' || destination_airport AS route_code,
    source_airport AS departure_id, destination_airport AS arrival_id,
    CAST(DATE '2026-03-02' + CAST(d AS INTEGER) AS DATE) AS outbound_date,
    'one_way' AS trip_type, 'INR' AS currency, 'in' AS country, 'en' AS language,
    1 AS travel_class, 1 AS adults
FROM routes, (SELECT unnest(range(7)) AS d) days
