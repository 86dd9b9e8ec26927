WITH sizes AS (SELECT label, count(*) AS n FROM $distinct_samples GROUP BY label),
sums AS (
    SELECT feature_index,
           count(*) FILTER (label = 0 AND feature_value > 0) AS n_benign,
           count(*) FILTER (label = 1 AND feature_value > 0) AS n_malware,
           sum(feature_value * (1 - label)) AS benign_calls,
           sum(feature_value * label) AS malware_calls
    FROM $sample_features
    GROUP BY feature_index
)
SELECT feature_index, feature_name, n_benign, n_malware,
       n_benign / (SELECT n FROM sizes WHERE label = 0) AS benign_rate,
       n_malware / (SELECT n FROM sizes WHERE label = 1) AS malware_rate,
       benign_calls / (SELECT n FROM sizes WHERE label = 0) AS benign_mean,
       malware_calls / (SELECT n FROM sizes WHERE label = 1) AS malware_mean
FROM sums JOIN $map_feature_names USING (feature_index)
