SELECT * FROM daily_units ORDER BY ALL NULLS LAST LIMIT 5
