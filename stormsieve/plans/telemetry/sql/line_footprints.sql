SELECT line_id, label, total_api_calls, unique_apis_used FROM $parsed_lines
