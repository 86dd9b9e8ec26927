SELECT item_nbr, count(*) AS n_rows, count(*) FILTER (units = 0) AS n_zero,
       sum(units)::BIGINT AS total_units
FROM daily_units
GROUP BY item_nbr
