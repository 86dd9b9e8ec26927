SELECT *, units_log AS y
FROM $demand_features
WHERE item_nbr IS NOT NULL AND units >= 0 AND tavg IS NOT NULL
