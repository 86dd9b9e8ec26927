SELECT * FROM daily_units WHERE item_nbr IN (SELECT item_nbr FROM $top_k_items)
