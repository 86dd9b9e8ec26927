SELECT *, month(cal_date)::INT AS month_number,
       ['Winter', 'Spring', 'Summer', 'Autumn'][month(cal_date) % 12 // 3 + 1] AS season
FROM daily_units
