WITH contrasts AS (
    SELECT driver, item_nbr, count(*) FILTER (holds) AS n_with,
           count(*) FILTER (NOT holds) AS n_without,
           avg(y) FILTER (holds) - avg(y) FILTER (NOT holds) AS difference,
           if(abs(difference) < 1e-9, 0, difference) AS lift
    FROM (SELECT item_nbr, y, tavg < 51 AS cold, is_raining = 1 AS rain, is_weekend = 1 AS weekend
          FROM $observations)
    UNPIVOT (holds FOR driver IN (cold, rain, weekend))
    GROUP BY driver, item_nbr
)
SELECT * EXCLUDE (difference),
       row_number() OVER (PARTITION BY driver ORDER BY round(lift, 9) DESC, item_nbr) AS lift_rank
FROM contrasts
WHERE n_with >= 20 AND n_without >= 20
