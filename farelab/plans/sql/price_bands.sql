WITH {offers}
SELECT path, itinerary_index, price, price_category FROM offers
