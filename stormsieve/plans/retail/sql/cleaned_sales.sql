SELECT * EXCLUDE (codesum)
FROM $sales_with_stations JOIN $clean_weather USING (station_nbr, cal_date)
