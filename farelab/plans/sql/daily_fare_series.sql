WITH {silver}
SELECT travel_date, route, airline, source_city, destination_city, avg(price) AS avg_price
FROM silver WHERE travel_date IS NOT NULL
GROUP BY travel_date, airline, source_city, destination_city, route
