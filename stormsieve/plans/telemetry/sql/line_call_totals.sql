SELECT line_id, total_api_calls FROM $parsed_lines
