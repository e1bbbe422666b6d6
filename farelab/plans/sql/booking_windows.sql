WITH {silver},
led AS (
    SELECT route, price, travel_date - CAST(event_time AS DATE) AS lead_days FROM silver
)
SELECT route,
    CASE WHEN lead_days <= 3 THEN '0-3' WHEN lead_days <= 7 THEN '4-7' WHEN lead_days <= 14 THEN '8-14'
         WHEN lead_days <= 30 THEN '15-30' ELSE '31+' END AS bucket,
    count(*) AS fare_events, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM led
WHERE lead_days IS NOT NULL AND lead_days >= 0 AND route IS NOT NULL
GROUP BY ALL
