ends AS (
    SELECT path, itinerary_index, travel_date,
        json_extract_string(legs[1], '$.departure_airport.time') AS dep_text,
        json_extract_string(legs[len(legs)], '$.arrival_airport.time') AS arr_text
    FROM offers
),
full_text AS (
    SELECT path, itinerary_index,
        CASE WHEN regexp_matches(dep_text, '^\d{1,2}:\d{2}( [AaPp][Mm])?$')
             THEN strftime(travel_date, '%Y-%-m-%-d') || ' ' || dep_text ELSE dep_text END AS dep,
        CASE WHEN regexp_matches(arr_text, '^\d{1,2}:\d{2}( [AaPp][Mm])?$')
             THEN strftime(travel_date, '%Y-%-m-%-d') || ' ' || arr_text ELSE arr_text END AS arr
    FROM ends
),
parts AS (
    SELECT path, itinerary_index,
        regexp_extract(dep, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2})(?: ([AaPp][Mm]))?$',
            ['y', 'mo', 'd', 'h', 'mi', 'ap']) AS dp,
        regexp_extract(arr, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2})(?: ([AaPp][Mm]))?$',
            ['y', 'mo', 'd', 'h', 'mi', 'ap']) AS ap
    FROM full_text
),
hours AS (
    SELECT path, itinerary_index, dp, ap,
        CASE WHEN dp.y = '' THEN NULL
             WHEN dp.ap = '' THEN CASE WHEN TRY_CAST(dp.h AS INTEGER) <= 23 THEN TRY_CAST(dp.h AS INTEGER) END
             WHEN TRY_CAST(dp.h AS INTEGER) BETWEEN 1 AND 12
                 THEN TRY_CAST(dp.h AS INTEGER) % 12 + CASE WHEN upper(dp.ap) = 'PM' THEN 12 ELSE 0 END
        END AS dh,
        CASE WHEN ap.y = '' THEN NULL
             WHEN ap.ap = '' THEN CASE WHEN TRY_CAST(ap.h AS INTEGER) <= 23 THEN TRY_CAST(ap.h AS INTEGER) END
             WHEN TRY_CAST(ap.h AS INTEGER) BETWEEN 1 AND 12
                 THEN TRY_CAST(ap.h AS INTEGER) % 12 + CASE WHEN upper(ap.ap) = 'PM' THEN 12 ELSE 0 END
        END AS ah
    FROM parts
),
times AS (
    SELECT path, itinerary_index,
        CASE WHEN dh IS NOT NULL AND TRY_CAST(dp.mi AS INTEGER) <= 59 THEN
            TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00', TRY_CAST(dp.y AS INTEGER), TRY_CAST(dp.mo AS INTEGER),
                TRY_CAST(dp.d AS INTEGER), dh, TRY_CAST(dp.mi AS INTEGER)) AS TIMESTAMP) END AS departure_datetime,
        CASE WHEN ah IS NOT NULL AND TRY_CAST(ap.mi AS INTEGER) <= 59 THEN
            TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00', TRY_CAST(ap.y AS INTEGER), TRY_CAST(ap.mo AS INTEGER),
                TRY_CAST(ap.d AS INTEGER), ah, TRY_CAST(ap.mi AS INTEGER)) AS TIMESTAMP) END AS arrival_datetime
    FROM hours
)
