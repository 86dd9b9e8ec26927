WITH counted AS (
    SELECT (SELECT count(DISTINCT file_name) FROM log_lines) AS n_files,
           (SELECT count(*) FROM log_lines) AS n_lines,
           (SELECT count(*) FROM $line_labels) AS n_parsed,
           (SELECT count(*) FROM $distinct_samples) AS n_samples,
           (SELECT count(*) FROM $map_feature_names) AS n_features,
           (SELECT count(*) FROM $name_lookup) AS n_dictionary
), drawn AS (
    SELECT *, ceil(0.2 * n_samples)::BIGINT AS n_test,
           ceil(0.1875 * (n_samples - n_test))::BIGINT AS n_validation
    FROM counted
)
SELECT n_files, n_lines, n_parsed, n_samples, n_features, n_features + 3 AS n_columns, n_dictionary,
       n_samples - n_test - n_validation AS n_train, n_validation, n_test
FROM drawn
