raw AS (
    SELECT decode(value) AS payload FROM fare_messages
),
bronze AS (
    SELECT
        payload,
        CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.event_id') END AS event_id,
        CASE WHEN json_valid(payload) THEN
            timezone('UTC', TRY_CAST(json_extract_string(payload, '$.event_time') AS TIMESTAMPTZ)) END AS event_time,
        CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.airline') END AS airline,
        CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.source_city') END AS source_city,
        CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.destination_city') END AS destination_city,
        CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.departure_time') END AS departure_time,
        CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.total_stops') END AS total_stops,
        CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.date') END AS date,
        CASE WHEN json_valid(payload) AND json_type(payload, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(payload, '$.price') AS DOUBLE) END AS price,
        CASE WHEN json_valid(payload) AND json_type(payload, '$.duration') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(payload, '$.duration') AS DOUBLE) END AS duration
    FROM raw
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_id ORDER BY event_time ASC NULLS LAST, payload ASC) AS rn
    FROM bronze
    WHERE event_id IS NOT NULL AND price > 0 AND isfinite(price) AND duration > 0 AND isfinite(duration)
),
capped AS (
    SELECT *,
        array_to_string(list_transform(string_split(source_city, ' '),
            lambda w: upper(w[1]) || lower(w[2:])), ' ') AS src,
        array_to_string(list_transform(string_split(destination_city, ' '),
            lambda w: upper(w[1]) || lower(w[2:])), ' ') AS dst
    FROM ranked WHERE rn = 1
),
silver AS (
    SELECT event_id, event_time, airline, src AS source_city, dst AS destination_city,
        departure_time, total_stops, duration, price, date,
        CASE WHEN src IS NULL AND dst IS NULL THEN NULL ELSE concat_ws('-', src, dst) END AS route,
        CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(date AS DATE) END AS travel_date
    FROM capped
)
