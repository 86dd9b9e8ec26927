SELECT * FROM $sales_with_reports SEMI JOIN $top_k_items USING (item_nbr)
