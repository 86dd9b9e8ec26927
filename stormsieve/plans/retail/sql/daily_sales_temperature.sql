SELECT cal_date, (row_number() OVER (ORDER BY cal_date))::INT AS day_no, tavg, total_units
FROM $item_days
WHERE item_nbr = 5
