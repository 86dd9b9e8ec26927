SELECT station_nbr, cal_date, preciptotal, if(preciptotal > 0, 1, 0) AS is_raining
FROM $clean_weather
