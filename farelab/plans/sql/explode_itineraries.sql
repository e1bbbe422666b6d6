WITH {offers}
SELECT path, itinerary_index, search_id, scrape_timestamp, route, travel_date, currency, list_name, leg_count
FROM offers
