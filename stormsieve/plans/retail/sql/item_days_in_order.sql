SELECT *, row_number() OVER (ORDER BY cal_date, item_nbr) AS row_no FROM $item_days
