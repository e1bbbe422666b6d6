SELECT * FROM fare_history ORDER BY line_no LIMIT 1000
