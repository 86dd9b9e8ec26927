SELECT sample_id, label, n_features, n_lines, n_files FROM $distinct_samples
