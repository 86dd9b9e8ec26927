WITH levels AS (
    SELECT item_nbr, tavg, count(*) AS n, sum(y) AS s FROM $observations GROUP BY ALL
), cuts AS (
    SELECT item_nbr, (tavg + lead(tavg) OVER rising) / 2 AS cut,
           (sum(n) OVER rising)::BIGINT AS n_cold,
           (sum(n) OVER item)::BIGINT - n_cold AS n_warm,
           sum(s) OVER rising / n_cold AS mean_cold,
           (sum(s) OVER item - sum(s) OVER rising) / n_warm AS mean_warm,
           sum(s) OVER item / sum(n) OVER item AS mean_all
    FROM levels
    WINDOW item AS (PARTITION BY item_nbr), rising AS (PARTITION BY item_nbr ORDER BY tavg)
), near_best AS (
    SELECT *, n_cold * (mean_cold - mean_all) ** 2 + n_warm * (mean_warm - mean_all) ** 2 AS gain
    FROM cuts
    WHERE n_cold >= 7 AND n_warm >= 7 AND n_cold + n_warm >= 20
    WINDOW item AS (PARTITION BY item_nbr)
    QUALIFY max(gain) OVER item > 1e-9 AND gain >= max(gain) OVER item - 1e-9
)
SELECT item_nbr, cut, gain, n_cold, mean_cold, n_warm, mean_warm
FROM near_best
QUALIFY cut = min(cut) OVER (PARTITION BY item_nbr)
