WITH filled AS (
    UNPIVOT (SELECT 'daily_units' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
             FROM daily_units)
    ON COLUMNS(* EXCLUDE (table_name, n_rows))
    UNION ALL
    UNPIVOT (SELECT 'store_stations' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
             FROM store_stations)
    ON COLUMNS(* EXCLUDE (table_name, n_rows))
    UNION ALL
    UNPIVOT (SELECT 'station_weather' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
             FROM station_weather)
    ON COLUMNS(* EXCLUDE (table_name, n_rows))
)
SELECT table_name, name AS column_name,
       CASE WHEN name = 'cal_date' THEN 'date'
            WHEN name IN ('store_nbr', 'item_nbr', 'station_nbr', 'units') THEN 'bigint'
            ELSE 'string' END AS data_type,
       n_rows, n_rows - value AS n_null
FROM filled
