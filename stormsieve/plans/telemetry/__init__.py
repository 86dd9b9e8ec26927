"""Transform raw API-call log lines and payloads into training splits with named features.

Lines, samples and payloads are all represented as sparse *records*: a sorted, deduplicated `apis`
array and a parallel `counts` array. They are pivoted to wide format only for export.
"""
