WITH {offers},
{times}
SELECT path, itinerary_index, departure_datetime, arrival_datetime,
    CAST(hour(departure_datetime) AS INTEGER) AS departure_hour,
    CAST(hour(arrival_datetime) AS INTEGER) AS arrival_hour
FROM times
