SELECT line_id, file_name, label,
       coalesce(list(feature_index ORDER BY feature_index) FILTER (feature_value IS NOT NULL), [])
           AS apis,
       coalesce(list(feature_value ORDER BY feature_index) FILTER (feature_value IS NOT NULL), [])
           AS counts,
       coalesce(sum(feature_value), 0) AS total_api_calls,
       count(*) FILTER (feature_value > 0) AS unique_apis_used
FROM log_lines
JOIN $line_labels USING (line_id)
LEFT JOIN $parse_sparse_lines USING (line_id, label)
GROUP BY ALL
