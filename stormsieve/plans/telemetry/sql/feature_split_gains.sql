WITH features AS $sample_features,
dense AS (
    SELECT sample_id, label, unnest((SELECT list(DISTINCT feature_index) FROM features))
               AS feature_index
    FROM $distinct_samples
), levels AS (
    SELECT feature_index, coalesce(feature_value, 0) AS value, sum(1 - label) AS b, sum(label) AS m
    FROM dense LEFT JOIN features USING (sample_id, label, feature_index)
    GROUP BY ALL
), cuts AS (
    SELECT feature_index, (value + lead(value) OVER rising) / 2 AS cut,
           sum(b) OVER rising AS b_below, sum(b) OVER feature - b_below AS b_above,
           sum(m) OVER rising AS m_below, sum(m) OVER feature - m_below AS m_above
    FROM levels
    WINDOW feature AS (PARTITION BY feature_index),
           rising AS (PARTITION BY feature_index ORDER BY value)
), near_best AS (
    -- A side with benign weight p and malware weight q has the squared error pq / (p + q).
    SELECT *, b_below / (b_below + b_above) / 2 AS p, m_below / (m_below + m_above) / 2 AS q,
           0.25 - p * q / (p + q) - (0.5 - p) * (0.5 - q) / (1 - p - q) AS gain
    FROM cuts
    WHERE b_below + m_below >= 20 AND b_above + m_above >= 20
      AND b_below + b_above > 0 AND m_below + m_above > 0
    WINDOW feature AS (PARTITION BY feature_index)
    QUALIFY max(gain) OVER feature > 1e-6 AND gain >= max(gain) OVER feature - 1e-12
)
SELECT feature_index, cut, gain, b_above::BIGINT AS n_benign_above,
       m_above::BIGINT AS n_malware_above
FROM near_best
QUALIFY cut = min(cut) OVER (PARTITION BY feature_index)
