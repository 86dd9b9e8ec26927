SELECT item_nbr, cal_date, count(*) AS n_rows, avg(tavg) AS tavg, sum(units)::BIGINT AS total_units
FROM $sales_with_stations JOIN $temperatures_as_numbers USING (station_nbr, cal_date)
WHERE item_nbr IS NOT NULL AND raw_tavg <> 'M'
GROUP BY item_nbr, cal_date
