WITH samples AS $distinct_samples
SELECT b.sample_id AS benign_id, m.sample_id AS malware_id, b.n_lines AS n_benign_lines,
       m.n_lines AS n_malware_lines, b.n_features
FROM samples b JOIN samples m USING (apis, counts)
WHERE b.label = 0 AND m.label = 1
