SELECT line_id, max(if(place = 1 AND number >= 0.30::DOUBLE, 1, 0)) AS label
FROM $log_tokens
GROUP BY line_id
HAVING NOT bool_or(is_bad)
