WITH {silver}
SELECT route,
    CASE WHEN price <= 5000 THEN 'low' WHEN price <= 10000 THEN 'medium' ELSE 'high' END AS band,
    count(*) AS fare_events
FROM silver WHERE route IS NOT NULL
GROUP BY ALL
