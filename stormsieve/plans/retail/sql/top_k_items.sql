SELECT (row_number() OVER (ORDER BY total_units DESC NULLS LAST, item_nbr))::INT AS item_rank,
       item_nbr, total_units
FROM $units_by_item
WHERE item_nbr IS NOT NULL
QUALIFY item_rank <= 3
