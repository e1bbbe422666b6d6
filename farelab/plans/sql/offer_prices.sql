WITH {offers}
SELECT path, itinerary_index, currency, price FROM offers
