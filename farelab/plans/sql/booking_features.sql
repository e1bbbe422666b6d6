SELECT airline, source_city, destination_city, stops,
    CAST(hour(timezone('UTC', booked_at)) AS INTEGER) AS booking_hour,
    CASE WHEN hour(timezone('UTC', booked_at)) <= 4 THEN 'Late Night'
         WHEN hour(timezone('UTC', booked_at)) <= 11 THEN 'Morning'
         WHEN hour(timezone('UTC', booked_at)) <= 16 THEN 'Afternoon'
         WHEN hour(timezone('UTC', booked_at)) <= 20 THEN 'Evening'
         WHEN hour(timezone('UTC', booked_at)) <= 23 THEN 'Night' END AS booking_slot,
    CAST(journey_date - CAST(timezone('UTC', booked_at) AS DATE) AS INTEGER) AS lead_days,
    CAST(day(journey_date) AS INTEGER) AS journey_day,
    CAST(month(journey_date) AS INTEGER) AS journey_month,
    duration_minutes, price
FROM bookings
