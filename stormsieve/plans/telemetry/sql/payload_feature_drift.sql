WITH in_samples AS (
    SELECT feature_name, count(DISTINCT sample_id) FILTER (feature_value > 0) AS n
    FROM $sample_features JOIN $map_feature_names USING (feature_index)
    GROUP BY feature_name
), in_payloads AS (
    SELECT feature_name, count(*) FILTER (call_count > 0) AS n
    FROM $payload_counts
    GROUP BY feature_name
), rates AS (
    SELECT feature_name, s.n IS NOT NULL AS is_known,
           coalesce(s.n, 0) AS n_samples, coalesce(p.n, 0) AS n_payloads,
           n_samples / (SELECT nullif(count(*), 0) FROM $distinct_samples) AS sample_rate,
           n_payloads / (SELECT nullif(count(DISTINCT payload_id), 0) FROM scoring_payloads)
               AS payload_rate
    FROM in_samples s FULL JOIN in_payloads p USING (feature_name)
)
SELECT *, payload_rate - sample_rate AS rate_shift FROM rates
