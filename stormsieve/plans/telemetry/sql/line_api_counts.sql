SELECT line_id, unique_apis_used FROM $parsed_lines
