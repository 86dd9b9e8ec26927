SELECT item_nbr, is_raining, if(is_raining = 1, 'Rainy Day', 'Clear Day') AS day_type,
       count(*) AS n_rows, avg(units_log) AS mean_sales
FROM $demand_features
WHERE item_nbr IS NOT NULL AND units >= 0
GROUP BY ALL
