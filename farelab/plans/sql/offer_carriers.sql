WITH {offers}
SELECT path, itinerary_index,
    nullif(array_to_string(list_sort(list_distinct(list_filter(
        list_transform(legs, lambda l: json_extract_string(l, '$.airline')),
        lambda x: x IS NOT NULL AND NOT regexp_matches(x, '^\s*$')))), ' + '), '') AS airline,
    nullif(array_to_string(list_sort(list_distinct(list_filter(
        list_transform(legs, lambda l: json_extract_string(l, '$.airplane')),
        lambda x: x IS NOT NULL AND NOT regexp_matches(x, '^\s*$')))), ' + '), '') AS aircraft,
    flight_number, travel_class
FROM offers
