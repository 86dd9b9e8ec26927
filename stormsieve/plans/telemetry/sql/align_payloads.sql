WITH slots AS $feature_slots,
placed AS (
    SELECT payload_id, slot, call_count AS slot_value
    FROM $payload_counts JOIN slots USING (feature_name)
), footprints AS (
    SELECT payload_id, coalesce(sum(slot_value), 0) AS calls,
           count(*) FILTER (slot_value > 0) AS used
    FROM (SELECT DISTINCT payload_id FROM scoring_payloads) LEFT JOIN placed USING (payload_id)
    GROUP BY payload_id
)
SELECT * FROM placed WHERE slot_value <> 0
UNION ALL
SELECT payload_id, (SELECT count(*)::INT FROM slots), calls FROM footprints
UNION ALL
SELECT payload_id, (SELECT count(*)::INT + 1 FROM slots), used FROM footprints
