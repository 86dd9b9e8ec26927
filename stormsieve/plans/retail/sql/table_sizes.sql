SELECT table_name, max(n_rows) AS n_rows, count(*)::INT AS n_columns
FROM $retail_source_catalog
GROUP BY table_name
