WITH {searches},
ok AS (
    SELECT iata_code, name, latitude, longitude FROM airports
    WHERE iso_country = 'IN' AND scheduled_service AND type IN ('large_airport', 'medium_airport')
)
SELECT s.path, s.departure_id, s.arrival_id,
    d.name AS departure_name, d.latitude AS departure_latitude, d.longitude AS departure_longitude,
    a.name AS arrival_name, a.latitude AS arrival_latitude, a.longitude AS arrival_longitude,
    d.iata_code IS NOT NULL AND a.iata_code IS NOT NULL AS both_known
FROM searches s
LEFT JOIN ok d ON s.departure_id = d.iata_code
LEFT JOIN ok a ON s.arrival_id = a.iata_code
