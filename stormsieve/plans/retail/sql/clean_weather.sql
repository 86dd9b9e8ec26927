SELECT station_nbr, cal_date, codesum,
       CASE WHEN regexp_full_match(
                     COLUMNS(* EXCLUDE (station_nbr, cal_date, codesum)),
                     '[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*')
             AND isfinite(TRY_CAST(COLUMNS(* EXCLUDE (station_nbr, cal_date, codesum)) AS DOUBLE))
            THEN TRY_CAST(COLUMNS(* EXCLUDE (station_nbr, cal_date, codesum)) AS DOUBLE) END
FROM $traces_replaced_in_reports
