SELECT station_nbr, cal_date,
       trim(snowfall, ' ' || chr(9) || chr(10) || chr(13)) AS snowfall,
       trim(preciptotal, ' ' || chr(9) || chr(10) || chr(13)) AS preciptotal
FROM $traces_replaced_in_reports
