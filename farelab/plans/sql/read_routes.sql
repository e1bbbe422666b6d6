SELECT source_airport, source_city, destination_airport, destination_city,
    source_airport || '_' || destination_airport AS route_code,
    source_airport || '-' || destination_airport AS route
FROM routes
