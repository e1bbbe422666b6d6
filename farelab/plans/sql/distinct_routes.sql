WITH {silver}
SELECT DISTINCT route FROM silver WHERE route IS NOT NULL ORDER BY route
