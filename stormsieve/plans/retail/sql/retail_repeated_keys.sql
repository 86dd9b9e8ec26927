SELECT table_name, cal_date, store_nbr, item_nbr, station_nbr, n_rows, n_versions
FROM (
    SELECT 'daily_units' AS table_name, cal_date, store_nbr, item_nbr,
           count(*) AS n_rows, count(DISTINCT t) AS n_versions
    FROM daily_units t
    WHERE cal_date IS NOT NULL AND store_nbr IS NOT NULL AND item_nbr IS NOT NULL
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'store_stations' AS table_name, store_nbr,
           count(*) AS n_rows, count(DISTINCT t) AS n_versions
    FROM store_stations t
    WHERE store_nbr IS NOT NULL
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'station_weather' AS table_name, station_nbr, cal_date,
           count(*) AS n_rows, count(DISTINCT t) AS n_versions
    FROM station_weather t
    WHERE station_nbr IS NOT NULL AND cal_date IS NOT NULL
    GROUP BY ALL
)
WHERE n_rows > 1
