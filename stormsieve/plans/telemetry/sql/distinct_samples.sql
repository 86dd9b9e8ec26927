SELECT min(line_id) AS sample_id, label, apis, counts, len(apis)::INT AS n_features,
       count(*) AS n_lines, count(DISTINCT file_name) AS n_files,
       any_value(total_api_calls) AS total_api_calls, unique_apis_used
FROM $parsed_lines
GROUP BY ALL
