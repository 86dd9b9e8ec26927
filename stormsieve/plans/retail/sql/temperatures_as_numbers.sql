SELECT station_nbr, cal_date, tavg AS raw_tavg,
       CASE WHEN regexp_full_match(
                     tavg, '[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*')
             AND isfinite(TRY_CAST(tavg AS DOUBLE))
            THEN TRY_CAST(tavg AS DOUBLE) END AS tavg
FROM station_weather
