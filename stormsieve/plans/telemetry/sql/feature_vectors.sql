WITH samples AS $distinct_samples, slots AS $feature_slots
SELECT *, (SELECT count(*)::INT + 2 FROM slots) AS n_slots
FROM (
    SELECT sample_id, slot, feature_value AS slot_value, label
    FROM $sample_features JOIN slots USING (feature_index)
    WHERE feature_value <> 0
    UNION ALL
    SELECT sample_id, (SELECT count(*)::INT FROM slots), total_api_calls, label FROM samples
    UNION ALL
    SELECT sample_id, (SELECT count(*)::INT + 1 FROM slots), unique_apis_used, label FROM samples
)
