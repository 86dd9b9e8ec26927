SELECT cal_date, store_nbr, item_nbr, station_nbr, units, tavg
FROM $sales_with_reports
WHERE item_nbr = 5 AND tavg <> 'M'
