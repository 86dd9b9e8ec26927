WITH listed AS (
    SELECT payload_id, unnest(calls) AS entry, generate_subscripts(calls, 1) AS place
    FROM scoring_payloads
)
SELECT payload_id, trim(entry.feature_name, ' ' || chr(9) || chr(10) || chr(13)) AS feature_name,
       arg_max(entry.call_count, place) AS call_count
FROM listed
WHERE feature_name NOT IN ('', 'total_api_calls', 'unique_apis_used') AND isfinite(entry.call_count)
GROUP BY ALL
