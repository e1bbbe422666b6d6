WITH {silver},
features AS (
    SELECT airline, source_city, destination_city, departure_time, total_stops
    FROM silver
    WHERE travel_date - CAST(event_time AS DATE) >= 0
      AND airline IS NOT NULL AND source_city IS NOT NULL AND destination_city IS NOT NULL
      AND departure_time IS NOT NULL AND total_stops IS NOT NULL
),
long AS (
    UNPIVOT features ON airline, source_city, destination_city, departure_time, total_stops
    INTO NAME feature VALUE value
),
counts AS (SELECT feature, value, count(*) AS frequency FROM long GROUP BY ALL)
SELECT feature, value, frequency,
    CAST(row_number() OVER (PARTITION BY feature ORDER BY frequency DESC, value ASC) - 1 AS INTEGER)
        AS category_index
FROM counts
