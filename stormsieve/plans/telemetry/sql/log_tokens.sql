WITH cut AS (
    SELECT line_id, string_split(trim(raw_line, ' ' || chr(9) || chr(10) || chr(13)), ' ') AS tokens
    FROM log_lines
), listed AS (
    SELECT line_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM cut
    WHERE tokens <> ['']
)
SELECT line_id, place, token, split_part(token, ':', 1) AS feature_index,
       if(place = 1, token, split_part(token, ':', 2)) AS spelled,
       CASE WHEN regexp_full_match(
                     spelled,
                     '[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*')
             AND isfinite(TRY_CAST(spelled AS DOUBLE))
            THEN TRY_CAST(spelled AS DOUBLE) END AS number,
       number IS NULL AND lower(trim(spelled, ' ' || chr(9) || chr(10) || chr(13))) <> 'nan'
           AS is_bad
FROM listed
WHERE place = 1 OR contains(token, ':')
