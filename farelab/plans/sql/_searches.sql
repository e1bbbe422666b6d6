files AS (
    SELECT path, content,
        json_valid(content) AND json_type(content) = 'OBJECT' AND regexp_matches(content, '^\s*\{[\s\S]*\}\s*$')
            AS parsed
    FROM search_files
),
searches AS (
    SELECT path, content,
        nullif(json_extract_string(content, '$.search_metadata.id'), '') AS search_id,
        timezone('UTC', TRY_CAST(replace(json_extract_string(content, '$.search_metadata.created_at'),
            ' UTC', '+00:00') AS TIMESTAMPTZ)) AS scrape_timestamp,
        json_extract_string(content, '$.search_parameters.departure_id') AS departure_id,
        json_extract_string(content, '$.search_parameters.arrival_id') AS arrival_id,
        json_extract_string(content, '$.search_parameters.departure_id') || '-'
            || json_extract_string(content, '$.search_parameters.arrival_id') AS route,
        TRY_CAST(json_extract_string(content, '$.search_parameters.outbound_date') AS DATE) AS travel_date,
        json_extract_string(content, '$.search_parameters.currency') AS currency
    FROM files
    WHERE parsed AND coalesce(json_type(content, '$.error'), 'NULL') = 'NULL'
)
