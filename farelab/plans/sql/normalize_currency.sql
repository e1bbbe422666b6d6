WITH {offers},
rates AS (SELECT DISTINCT currency, valid_from, rate FROM fx_rates),
priced AS (
    SELECT path, itinerary_index, currency, price, CAST(scrape_timestamp AS DATE) AS day
    FROM offers WHERE price IS NOT NULL
)
SELECT p.path, p.itinerary_index, p.currency, p.price, r.rate, p.price * CAST(r.rate AS DOUBLE) AS price_inr
FROM priced p ASOF LEFT JOIN rates r ON p.currency = r.currency AND p.day >= r.valid_from
