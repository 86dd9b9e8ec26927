WITH fates AS (
    SELECT store_nbr, units,
           (SELECT count(s.station_nbr) FROM store_stations s WHERE s.store_nbr = d.store_nbr)
               AS stations,
           (SELECT count(*) FROM store_stations s JOIN station_weather w USING (station_nbr)
            WHERE s.store_nbr = d.store_nbr AND w.cal_date = d.cal_date) AS reports
    FROM daily_units d
)
SELECT store_nbr, count(*) AS n_rows,
       count(*) FILTER (stations = 0) AS n_no_station,
       count(*) FILTER (stations > 0 AND reports = 0) AS n_no_weather,
       count(*) FILTER (reports > 0) AS n_matched,
       sum(reports)::BIGINT AS n_joined,
       coalesce(sum(units) FILTER (reports = 0), 0)::BIGINT AS units_lost
FROM fates
GROUP BY store_nbr
