WITH {offers}
SELECT path, itinerary_index, price,
    coalesce(price = min(price) OVER (PARTITION BY path), false) AS cheapest_flag
FROM offers
