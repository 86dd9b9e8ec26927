SELECT station_nbr, count(*) AS n_rows,
       count(*) FILTER (measured AND coded) AS n_both,
       count(*) FILTER (measured AND NOT coded) AS n_measured_only,
       count(*) FILTER (coded AND NOT measured) AS n_coded_only,
       (n_measured_only + n_coded_only) / n_rows AS contradiction_rate
FROM (SELECT station_nbr, coalesce(preciptotal > 0, false) AS measured,
             regexp_matches(coalesce(codesum, ''), '[Rr][Aa]|[Dd][Zz]|[Ss][Nn]') AS coded
      FROM $clean_weather)
GROUP BY station_nbr
