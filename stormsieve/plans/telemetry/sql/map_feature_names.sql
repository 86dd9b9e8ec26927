SELECT feature_index, coalesce(feature_name, feature_index) AS feature_name,
       feature_number IS NOT NULL AS is_mapped, n_lines
FROM (SELECT feature_index, count(*) AS n_lines FROM $parse_sparse_lines GROUP BY ALL)
LEFT JOIN $name_lookup ON feature_number = feature_index
