SELECT *, if(isodow(cal_date) IN (6, 7), 1, 0) AS is_weekend FROM daily_units
