SELECT line_id, label, feature_index, last(number ORDER BY place) AS feature_value
FROM $log_tokens JOIN $line_labels USING (line_id)
WHERE place > 1
GROUP BY ALL
HAVING feature_value IS NOT NULL
