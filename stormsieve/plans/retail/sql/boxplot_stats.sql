WITH sales AS (SELECT units::DOUBLE AS units, units_log FROM $demand_features WHERE units >= 0),
points AS (SELECT * FROM sales UNPIVOT (value FOR variable_name IN (units, units_log))),
boxes AS (
    SELECT variable_name, quantile_cont(value, 0.25) AS q1, median(value) AS median_value,
           quantile_cont(value, 0.75) AS q3, 1.5 * (q3 - q1) + 1e-9 AS reach
    FROM points
    GROUP BY variable_name
)
SELECT variable_name, count(value) AS n_rows,
       min(value) FILTER (value >= q1 - reach) AS lower_whisker, q1, median_value, q3,
       max(value) FILTER (value <= q3 + reach) AS upper_whisker,
       count(*) FILTER (value NOT BETWEEN q1 - reach AND q3 + reach) AS n_outliers
FROM (VALUES ('units'), ('units_log')) names (variable_name)
LEFT JOIN boxes USING (variable_name)
LEFT JOIN points USING (variable_name)
GROUP BY ALL
