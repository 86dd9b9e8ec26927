SELECT column_name AS measure, 'double' AS data_type, n_rows, n_missing
FROM $profile_columns
WHERE column_name <> 'units'
