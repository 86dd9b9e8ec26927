SELECT cal_date, store_nbr, item_nbr, station_nbr, units
FROM daily_units JOIN store_stations USING (store_nbr)
