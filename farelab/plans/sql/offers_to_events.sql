WITH {offers},
{times},
with_parts AS (
    SELECT o.*,
        array_to_string(list_sort(list_distinct(list_filter(
            list_transform(legs, lambda l: json_extract_string(l, '$.airline')),
            lambda x: x IS NOT NULL AND NOT regexp_matches(x, '^\s*$')))), ' + ') AS airlines,
        CAST(coalesce(nullif(total_duration, 0), TRY_CAST(json_extract(legs[1], '$.duration') AS BIGINT))
            AS DOUBLE) AS minutes
    FROM offers o
)
SELECT o.path || '#' || CAST(o.itinerary_index AS VARCHAR) AS event_id,
    o.scrape_timestamp AS event_time,
    nullif(o.airlines, '') AS airline,
    s.city AS source_city, d.city AS destination_city,
    CASE WHEN hour(t.departure_datetime) <= 4 THEN 'Late Night' WHEN hour(t.departure_datetime) <= 11 THEN 'Morning'
         WHEN hour(t.departure_datetime) <= 16 THEN 'Afternoon' WHEN hour(t.departure_datetime) <= 20 THEN 'Evening'
         WHEN hour(t.departure_datetime) <= 23 THEN 'Night' END AS departure_time,
    CASE WHEN hour(t.arrival_datetime) <= 4 THEN 'Late Night' WHEN hour(t.arrival_datetime) <= 11 THEN 'Morning'
         WHEN hour(t.arrival_datetime) <= 16 THEN 'Afternoon' WHEN hour(t.arrival_datetime) <= 20 THEN 'Evening'
         WHEN hour(t.arrival_datetime) <= 23 THEN 'Night' END AS arrival_time,
    o.minutes / 60.0 AS duration,
    CASE WHEN o.leg_count = 1 THEN 'zero' WHEN o.leg_count = 2 THEN 'one' ELSE 'two_or_more' END AS total_stops,
    CASE WHEN s.city IS NULL AND d.city IS NULL THEN NULL ELSE concat_ws('-', s.city, d.city) END AS route,
    strftime(o.travel_date, '%Y-%m-%d') AS date,
    CAST(o.price AS DOUBLE) AS price,
    'collector_offers' AS ingestion_source
FROM with_parts o
JOIN times t ON o.path = t.path AND o.itinerary_index = t.itinerary_index
LEFT JOIN city_aliases s ON o.departure_id = s.alias
LEFT JOIN city_aliases d ON o.arrival_id = d.alias
