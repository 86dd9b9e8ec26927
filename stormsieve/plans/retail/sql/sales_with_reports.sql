SELECT *
FROM daily_units
JOIN store_stations USING (store_nbr)
JOIN station_weather USING (station_nbr, cal_date)
