WITH totals AS (
    SELECT store_nbr, item_nbr, sum(units)::BIGINT AS total_units
    FROM daily_units
    WHERE store_nbr IS NOT NULL AND item_nbr IS NOT NULL AND units IS NOT NULL
    GROUP BY ALL
), chain AS (SELECT item_nbr AS chain_item FROM $top_k_items)
SELECT store_nbr,
       (row_number() OVER (PARTITION BY store_nbr ORDER BY total_units DESC, item_nbr))::INT
           AS item_rank,
       item_nbr, total_units, chain_item IS NOT NULL AS chain_top
FROM totals LEFT JOIN chain ON chain_item = item_nbr
QUALIFY item_rank <= 3
