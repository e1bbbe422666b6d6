WITH seen AS (
    SELECT DISTINCT array_to_string(list_transform(string_split(c, ' '),
        lambda w: upper(w[1]) || lower(w[2:])), ' ') AS city
    FROM (
        SELECT trim(source_city, E' \t\n\r\x0B\x0C') AS c FROM fare_history
        UNION ALL
        SELECT trim(destination_city, E' \t\n\r\x0B\x0C') FROM fare_history
    )
    WHERE c IS NOT NULL AND c <> '' AND lower(c) <> 'nan'
),
required(city) AS (
    VALUES ('Ambervale'), ('Brightwater'), ('Cedarport'), ('Dunmore'), ('Eastmarsh'),
           ('Fernhill'), ('Glenrock'), ('Saint Rowan'), ('Quillmouth')
)
SELECT city FROM required WHERE city NOT IN (SELECT city FROM seen) ORDER BY city
