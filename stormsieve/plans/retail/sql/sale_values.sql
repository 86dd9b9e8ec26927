SELECT cal_date, column_name, value
FROM (SELECT * EXCLUDE (store_nbr, item_nbr, station_nbr) REPLACE (units::DOUBLE AS units)
      FROM $cleaned_sales)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (cal_date))))
