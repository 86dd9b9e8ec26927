SELECT * FROM daily_units SEMI JOIN $top_k_items USING (item_nbr)
