WITH sales AS $demand_features
SELECT 'item_nbr' AS factor_name, item_nbr::VARCHAR AS level_name,
       row_number() OVER (ORDER BY item_nbr) AS level_code, count(*) AS n_rows
FROM sales WHERE item_nbr IS NOT NULL GROUP BY item_nbr
UNION ALL
SELECT 'season', season, row_number() OVER (ORDER BY season), count(*)
FROM sales GROUP BY season
UNION ALL
SELECT 'is_raining', is_raining::VARCHAR, row_number() OVER (ORDER BY is_raining), count(*)
FROM sales GROUP BY is_raining
