SELECT line_id, file_name, line_no, if(min(place) = 1, 'bad_risk', 'bad_value') AS reason,
       arg_min(token, place) AS bad_token, raw_line
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no
      FROM log_lines)
JOIN $log_tokens USING (line_id)
WHERE is_bad
GROUP BY ALL
