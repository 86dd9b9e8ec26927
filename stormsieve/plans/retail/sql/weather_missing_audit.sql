WITH raw AS (
    SELECT station_nbr, measure, count(*) AS n_rows,
           count(*) FILTER (trim(reading, ' ' || chr(9) || chr(10) || chr(13)) = 'T'
                            AND measure IN ('snowfall', 'preciptotal')) AS n_trace,
           count(*) FILTER (trim(reading, ' ' || chr(9) || chr(10) || chr(13)) = 'M') AS n_marked
    FROM station_weather UNPIVOT INCLUDE NULLS (
        reading FOR measure IN (COLUMNS(* EXCLUDE (station_nbr, cal_date, codesum))))
    GROUP BY ALL
), cleaned AS (
    SELECT station_nbr, measure, count(*) - count(reading) AS n_missing
    FROM $clean_weather UNPIVOT INCLUDE NULLS (
        reading FOR measure IN (COLUMNS(* EXCLUDE (station_nbr, cal_date, codesum))))
    GROUP BY ALL
)
SELECT r.station_nbr, r.measure, n_rows, n_rows - n_missing - n_trace AS n_numeric, n_trace,
       n_marked, n_missing - n_marked AS n_other, n_missing
FROM raw r
JOIN cleaned c ON r.station_nbr IS NOT DISTINCT FROM c.station_nbr AND r.measure = c.measure
