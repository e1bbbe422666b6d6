{searches},
lists AS (
    SELECT *,
        list_concat(
            list_transform(coalesce(TRY_CAST(json_extract(content, '$.best_flights') AS JSON[]), []),
                lambda x: {'list_name': 'best', 'it': x}),
            list_transform(coalesce(TRY_CAST(json_extract(content, '$.other_flights') AS JSON[]), []),
                lambda x: {'list_name': 'other', 'it': x})) AS its
    FROM searches
),
exploded AS (
    SELECT path, search_id, scrape_timestamp, departure_id, arrival_id, route, travel_date, currency,
        unnest(its) AS e, unnest(range(len(its))) AS itinerary_index
    FROM lists
),
typed AS (
    SELECT path, CAST(itinerary_index AS INTEGER) AS itinerary_index, search_id, scrape_timestamp,
        departure_id, arrival_id, route, travel_date, currency, e.list_name AS list_name,
        TRY_CAST(json_extract(e.it, '$.flights') AS JSON[]) AS legs,
        CASE json_type(e.it, '$.price')
            WHEN 'VARCHAR' THEN TRY_CAST(nullif(regexp_replace(json_extract_string(e.it, '$.price'),
                '[^0-9]', '', 'g'), '') AS BIGINT)
            WHEN 'DOUBLE' THEN CAST(trunc(CAST(json_extract(e.it, '$.price') AS DOUBLE)) AS BIGINT)
            WHEN 'BIGINT' THEN CAST(json_extract(e.it, '$.price') AS BIGINT)
            WHEN 'UBIGINT' THEN CAST(json_extract(e.it, '$.price') AS BIGINT)
        END AS price,
        TRY_CAST(json_extract(e.it, '$.total_duration') AS BIGINT) AS total_duration
    FROM exploded
),
offers AS (
    SELECT *, CAST(len(legs) AS INTEGER) AS leg_count,
        nullif(array_to_string(list_filter(
            list_transform(legs, lambda l: json_extract_string(l, '$.flight_number')),
            lambda x: x IS NOT NULL AND NOT regexp_matches(x, '^\s*$')), ' + '), '') AS flight_number,
        json_extract_string(legs[1], '$.travel_class') AS travel_class,
        CASE WHEN price <= 5000 THEN 'low' WHEN price <= 10000 THEN 'medium'
             WHEN price > 10000 THEN 'high' END AS price_category
    FROM typed
    WHERE len(legs) > 0
)
