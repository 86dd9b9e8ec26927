SELECT cal_date, store_nbr, item_nbr, station_nbr, units, tavg, preciptotal, snowfall,
       if(preciptotal > 0, 1, 0) AS is_raining,
       isodow(cal_date)::INT AS weekday_number,
       if(isodow(cal_date) IN (6, 7), 1, 0) AS is_weekend,
       month(cal_date)::INT AS month_number,
       ['Winter', 'Spring', 'Summer', 'Autumn'][month(cal_date) % 12 // 3 + 1] AS season,
       CASE WHEN units >= 0 THEN ln(units + 1) END AS units_log
FROM $cleaned_sales
