SELECT feature_index, feature_name, (row_number() OVER (ORDER BY feature_index) - 1)::INT AS slot
FROM $map_feature_names
