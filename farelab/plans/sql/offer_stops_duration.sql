WITH {offers}
SELECT path, itinerary_index, leg_count - 1 AS stops,
    nullif(array_to_string(list_filter(
        list_transform(legs[1:len(legs) - 1], lambda l: json_extract_string(l, '$.arrival_airport.id')),
        lambda x: x IS NOT NULL AND NOT regexp_matches(x, '^\s*$')), '|'), '') AS stop_airports,
    CAST(coalesce(nullif(total_duration, 0), TRY_CAST(json_extract(legs[1], '$.duration') AS BIGINT))
        AS INTEGER) AS duration_minutes
FROM offers
