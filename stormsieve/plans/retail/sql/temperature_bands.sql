SELECT item_nbr, tavg, if(tavg < 51, 'Cold', 'Warm') AS band, count(*) AS n_rows,
       avg(y) AS mean_sales
FROM $observations
GROUP BY ALL
