SELECT sample_id, label, unnest(apis) AS feature_index, unnest(counts) AS feature_value
FROM $distinct_samples
